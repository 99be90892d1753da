-- uses: stored_ratings, distinct_games
SELECT source, league_id, season, team,
    count(*) AS n_rows,
    count(DISTINCT loaded_at) AS n_loads,
    count(DISTINCT strength) FILTER (isfinite(strength)) AS n_values,
    max(rating_id) AS current_rating_id,
    (
        SELECT count(*) FROM distinct_games AS g
        WHERE g.league_id = r.league_id AND g.season = r.season AND r.team IN (g.team, g.opponent)
    ) AS n_games
FROM stored_ratings AS r
WHERE team IS NOT NULL
GROUP BY source, league_id, season, team
HAVING count(*) > 1
