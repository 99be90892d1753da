-- uses: efficiency_rows, power_rows, current_pages, name_map_merge, late_games_merge
WITH ratings AS (
    SELECT p.source, p.league_id, p.season, coalesce(canonical_name, team) AS name
    FROM (SELECT page_id, team FROM efficiency_rows UNION ALL SELECT page_id, team FROM power_rows)
    JOIN current_pages AS p USING (page_id)
    LEFT JOIN name_map_merge AS d
        ON d.league_id = p.league_id AND d.source = p.source AND d.alias_name = team
), rated AS (
    SELECT league_id, season,
        count(*) FILTER (source = 'efficiency') AS n_efficiency,
        count(*) FILTER (source = 'power') AS n_power,
        list_intersect(
            list(name) FILTER (source = 'efficiency'), list(name) FILTER (source = 'power')
        ) AS names
    FROM ratings
    GROUP BY league_id, season
)
SELECT league_id, season,
    coalesce(max(n_efficiency), 0) AS n_efficiency,
    coalesce(max(n_power), 0) AS n_power,
    count(winner) AS n_games,
    n_games - count(*) FILTER (list_contains(names, team) AND list_contains(names, opponent))
        AS n_unmatched,
    n_unmatched = 0 AS ok
FROM rated FULL JOIN (FROM late_games_merge WHERE season > 2002) USING (league_id, season)
GROUP BY league_id, season
