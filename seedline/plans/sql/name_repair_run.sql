-- uses: efficiency_rows, power_rows, current_pages, alias_dictionary, name_map_merge, late_games_merge
WITH printed AS (
    SELECT p.league_id, p.season, p.source, team AS alias_name
    FROM (SELECT page_id, team FROM efficiency_rows UNION ALL SELECT page_id, team FROM power_rows)
    JOIN current_pages AS p USING (page_id)
), rated AS (
    SELECT 1 AS run_no, printed.*, coalesce(canonical_name, alias_name) AS name
    FROM printed LEFT JOIN alias_dictionary USING (league_id, source, alias_name)
    UNION
    SELECT 2, printed.*, coalesce(canonical_name, alias_name)
    FROM printed LEFT JOIN name_map_merge USING (league_id, source, alias_name)
), played AS (
    SELECT league_id, season, unnest(['efficiency', 'power']) AS source, name, count(*) AS n_games
    FROM (SELECT *, unnest(list_distinct([team, opponent])) AS name FROM late_games_merge)
    WHERE season > 2002
    GROUP BY league_id, season, name
)
SELECT league_id, season, source, name,
    CASE max(run_no) WHEN 2 THEN 'fixed' WHEN 1 THEN 'broken' ELSE 'still_missing' END AS outcome,
    n_games,
    list_sort(list_distinct(list(alias_name))) AS page_names
FROM played LEFT JOIN rated USING (league_id, season, source, name)
GROUP BY league_id, season, source, name, n_games
HAVING count(DISTINCT run_no) < 2
