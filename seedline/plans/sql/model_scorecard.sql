-- uses: game_scoring
SELECT model_name,
    CASE
        WHEN league_id IS NULL AND season IS NULL THEN 'all'
        WHEN league_id IS NULL THEN 'season'
        WHEN season IS NULL THEN 'league'
        ELSE 'league_season'
    END AS level,
    league_id, season,
    count(*) AS n_games,
    avg((predicted = label)::INTEGER) AS accuracy,
    avg(-ln(greatest(if(label = 1, p, 1 - p), 1e-15))) AS log_loss,
    avg((p - label) ** 2) AS brier
FROM game_scoring
GROUP BY model_name, CUBE (league_id, season)
