-- uses: game_margins
SELECT model_name, season,
    count(*) AS n_games,
    count(*) FILTER (margin > 0 AND swapped > 0) AS n_team_both,
    count(*) FILTER (margin <= 0 AND swapped <= 0) AS n_opponent_both,
    avg(1 / (1 + exp(-margin)) + 1 / (1 + exp(-swapped))) AS mean_total
FROM game_margins
GROUP BY model_name, season
