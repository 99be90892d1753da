-- The rows of both stored tables together.
SELECT 'efficiency' AS source, rating_id, league_id, season, team, adj_em AS strength, loaded_at
FROM stored_efficiency
UNION ALL
SELECT 'power', rating_id, league_id, season, team, predictor, loaded_at
FROM stored_power
