-- uses: stored_ratings
SELECT league_id, season, source, team AS name,
    count(DISTINCT side_id) AS n_reports,
    min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM (
    SELECT side_id, league_id, season, received_at,
        unnest(['efficiency', 'efficiency', 'power', 'power']) AS source,
        unnest([team, opponent, team, opponent]) AS team
    FROM game_sides
    WHERE season > 2002
)
ANTI JOIN stored_ratings USING (league_id, season, source, team)
WHERE team IS NOT NULL
GROUP BY league_id, season, source, team
