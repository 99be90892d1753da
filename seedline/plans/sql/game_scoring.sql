-- uses: game_margins
SELECT model_name, side_id, league_id, season, label,
    1 / (1 + exp(-margin)) AS p,
    (margin > 0)::BIGINT AS predicted
FROM game_margins
