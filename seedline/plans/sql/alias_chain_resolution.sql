-- uses: alias_dictionary
WITH RECURSIVE moves AS (
    SELECT league_id, source, alias_name AS name, canonical_name AS next_name
    FROM alias_dictionary
    WHERE alias_name <> canonical_name
), visits AS (
    SELECT league_id, source, alias_name, alias_name AS name FROM alias_dictionary
    UNION
    SELECT league_id, source, alias_name, next_name
    FROM visits JOIN moves USING (league_id, source, name)
)
SELECT league_id, source, alias_name,
    max(name) FILTER (next_name IS NULL) AS final_name,
    if(final_name IS NULL, NULL, count(next_name)) AS hops,
    final_name IS NULL AS in_loop
FROM visits LEFT JOIN moves USING (league_id, source, name)
GROUP BY league_id, source, alias_name
