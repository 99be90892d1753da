-- uses: stored_ratings, alias_dictionary
WITH mapped AS (
    SELECT r.source, rating_id, r.league_id, season,
        team AS old_team, coalesce(canonical_name, team) AS new_team
    FROM stored_ratings AS r
    LEFT JOIN alias_dictionary AS d
        ON d.league_id = r.league_id AND d.source = r.source AND d.alias_name = r.team
)
SELECT *,
    EXISTS (
        FROM mapped AS o
        WHERE o.source = m.source AND o.league_id = m.league_id AND o.season = m.season
            AND o.new_team = m.new_team AND o.old_team <> m.old_team
    ) AS collides
FROM mapped AS m
WHERE old_team <> new_team
