-- uses: name_mismatch_audit, stored_ratings
WITH checks AS (
    SELECT side_id, league_id, season,
        unnest(['efficiency', 'efficiency', 'power', 'power']) AS source,
        unnest([team, opponent, team, opponent]) AS name,
        unnest([team_efficiency, opp_efficiency, team_power, opp_power]) AS found
    FROM name_mismatch_audit
)
SELECT league_id, source, name,
    count(DISTINCT side_id) AS n_games,
    min(season) AS first_season,
    max(season) AS last_season,
    EXISTS (
        FROM stored_ratings AS r
        WHERE r.league_id = c.league_id AND r.source = c.source AND r.team = c.name
    ) AS rated_elsewhere,
    row_number() OVER (PARTITION BY league_id ORDER BY n_games DESC, source, name) AS priority
FROM checks AS c
WHERE name IS NOT NULL AND found IS NULL
GROUP BY league_id, source, name
