-- uses: distinct_games
WITH e AS (SELECT DISTINCT league_id, season, team FROM stored_efficiency),
    p AS (SELECT DISTINCT league_id, season, team FROM stored_power)
SELECT g.side_id, g.league_id, g.season, g.team, g.opponent,
    te.team AS team_efficiency, oe.team AS opp_efficiency,
    tp.team AS team_power, op.team AS opp_power
FROM distinct_games AS g
LEFT JOIN e AS te ON te.league_id = g.league_id AND te.season = g.season AND te.team = g.team
LEFT JOIN e AS oe ON oe.league_id = g.league_id AND oe.season = g.season AND oe.team = g.opponent
LEFT JOIN p AS tp ON tp.league_id = g.league_id AND tp.season = g.season AND tp.team = g.team
LEFT JOIN p AS op ON op.league_id = g.league_id AND op.season = g.season AND op.team = g.opponent
WHERE g.season > 2002 AND (te.team IS NULL OR oe.team IS NULL OR tp.team IS NULL OR op.team IS NULL)
