-- uses: upload_records, alias_dictionary
WITH uploaded AS (
    SELECT DISTINCT ON (league_id, source, alias_name)
        league_id, replace(kind, '_names', '') AS source,
        texts['Alias'] AS alias_name, texts['Canonical'] AS target
    FROM upload_records
    WHERE kind IN ('efficiency_names', 'power_names')
        AND alias_name IS NOT NULL AND target IS NOT NULL
    ORDER BY upload_id DESC, record_no DESC
)
SELECT league_id, source, alias_name,
    coalesce(target, d.canonical_name) AS canonical_name,
    d.canonical_name AS previous_name,
    CASE
        WHEN previous_name IS NULL THEN 'inserted'
        WHEN previous_name <> target THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM alias_dictionary AS d FULL JOIN uploaded USING (league_id, source, alias_name)
