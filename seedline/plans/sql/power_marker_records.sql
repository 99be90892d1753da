-- uses: page_text_extraction
WITH starts AS (
    SELECT page_id, tokens, if(season <= 2013, 6, 8) AS width,
        unnest(range(1, n_tokens + 1)) AS start
    FROM rating_pages JOIN page_text_extraction USING (page_id)
    WHERE source = 'power' AND http_status = 200 AND selector = if(season <= 2013, 'block', 'font')
)
SELECT page_id,
    row_number() OVER (PARTITION BY page_id ORDER BY start) AS record_no,
    chunks,
    len(chunks) = width AS complete,
    array_to_string([len(regexp_extract_all(chunk, '[^\s\pZ]+')) FOR chunk IN chunks], '-')
        AS field_counts
FROM (
    SELECT page_id, start, width, tokens[start:start + width - 1] AS chunks
    FROM starts
    WHERE contains(tokens[start], '&nbsp') AND contains(tokens[start], '=')
)
