-- uses: name_mismatch_audit, stored_ratings
WITH newest AS (
    SELECT DISTINCT ON (source, league_id, season, lower(team))
        source, league_id, season, lower(team) AS name, rating_id,
        if(isfinite(strength), strength, NULL) AS strength
    FROM stored_ratings
    ORDER BY rating_id DESC
), e AS (FROM newest WHERE source = 'efficiency'), p AS (FROM newest WHERE source = 'power')
SELECT side_id, g.league_id, g.season, team, opponent,
    te.rating_id AS team_efficiency_id, oe.rating_id AS opp_efficiency_id,
    tp.rating_id AS team_power_id, op.rating_id AS opp_power_id,
    list_count([te.name, oe.name, tp.name, op.name])
        - list_count([team_efficiency, opp_efficiency, team_power, opp_power]) AS n_recovered,
    list_count([te.name, oe.name, tp.name, op.name]) = 4 AS all_matched,
    te.strength - oe.strength AS adj_em,
    tp.strength - op.strength AS predictor
FROM name_mismatch_audit AS g
LEFT JOIN e AS te ON te.league_id = g.league_id AND te.season = g.season AND te.name = lower(team)
LEFT JOIN e AS oe
    ON oe.league_id = g.league_id AND oe.season = g.season AND oe.name = lower(opponent)
LEFT JOIN p AS tp ON tp.league_id = g.league_id AND tp.season = g.season AND tp.name = lower(team)
LEFT JOIN p AS op
    ON op.league_id = g.league_id AND op.season = g.season AND op.name = lower(opponent)
WHERE n_recovered > 0
