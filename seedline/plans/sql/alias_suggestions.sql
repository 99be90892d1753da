-- uses: unmatched_name_worklist, stored_ratings
-- DuckDB counts edits in bytes, so each pair's characters are first recoded to one byte each.
WITH pairs AS (
    SELECT DISTINCT league_id, source, name, team AS candidate,
        lower(trim(name, ' ')) AS a, lower(trim(team, ' ')) AS b
    FROM unmatched_name_worklist JOIN stored_ratings USING (league_id, source)
    WHERE team <> name
), measured AS (
    SELECT league_id, source, name, candidate,
        array_to_string(list_sort(list_distinct(string_split(a || b, ''))), '') AS alphabet,
        array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS codes,
        levenshtein(translate(a, alphabet, codes), translate(b, alphabet, codes)) AS distance
    FROM pairs
)
SELECT league_id, source, name,
    row_number() OVER (PARTITION BY league_id, source, name ORDER BY distance, candidate)
        AS choice_no,
    candidate, distance
FROM measured
WHERE distance <= 3
QUALIFY choice_no <= 3
