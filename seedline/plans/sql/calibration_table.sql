-- uses: game_scoring
SELECT model_name, bin_no,
    count(p) AS n_games,
    count(p) FILTER (label = 1) AS n_wins,
    avg(p) AS mean_p,
    n_wins / nullif(n_games, 0) AS win_rate
FROM (SELECT model_name, unnest(range(10)) AS bin_no FROM scoring_models)
LEFT JOIN (SELECT *, least(floor(10 * p), 9)::BIGINT AS bin_no FROM game_scoring)
    USING (model_name, bin_no)
GROUP BY model_name, bin_no
