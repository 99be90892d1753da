"""DuckDB reference queries for three of the jobs, used by the tests to verify their output."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM contents
"""

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 3, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i : i + 3], ' ')
    )) AS shingles
    FROM split
), tokens AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM tokens a JOIN tokens b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, there FROM reachable JOIN links ON reached = here
)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
    count(*) AS component_size
FROM sets JOIN reachable USING (doc_id)
GROUP BY doc_id
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest(list_transform(
        range(1, len(words) - least(len(words), 10) + 2),
        lambda i: array_to_string(words[i : i + 9], ' ')
    )) AS phrase
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark)
    WHERE len(words) > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i : i + size - 1], ' ')
    )) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM phrases JOIN windows USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
