-- uses: efficiency_rows, current_pages, alias_dictionary
SELECT r.* REPLACE (coalesce(d.canonical_name, r.team) AS team)
FROM efficiency_rows AS r
LEFT JOIN alias_dictionary AS d
    ON d.league_id = r.league_id AND d.source = 'efficiency' AND d.alias_name = r.team
WHERE r.page_id IN (SELECT page_id FROM current_pages)
