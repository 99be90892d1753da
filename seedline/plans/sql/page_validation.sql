-- uses: efficiency_captures, efficiency_rows, power_marker_records, power_rows, current_pages
WITH row_counts AS (
    SELECT page_id, count(*) AS n_rows
    FROM (SELECT page_id FROM efficiency_rows UNION ALL SELECT page_id FROM power_rows)
    GROUP BY page_id
), judged AS (
    SELECT *,
        CASE
            WHEN http_status IS DISTINCT FROM 200 OR html IS NULL THEN 'fetch_failed'
            WHEN n_rows > 0 THEN 'ok'
            WHEN page_id IN (SELECT page_id FROM efficiency_captures WHERE len(cells) >= 11)
                OR page_id IN (SELECT page_id FROM power_marker_records) THEN 'bad_shape'
            ELSE 'no_records'
        END AS verdict,
        page_id IN (SELECT page_id FROM current_pages) AS is_current
    FROM rating_pages LEFT JOIN row_counts USING (page_id)
    WHERE source IN ('efficiency', 'power')
)
SELECT page_id, source, verdict, coalesce(n_rows, 0) AS n_rows, is_current,
    CASE WHEN is_current AND verdict <> 'ok' THEN
        arg_max(page_id, (fetched_at, page_id)) FILTER (verdict = 'ok')
            OVER (PARTITION BY league_id, source, season, division_no)
    END AS fallback_page_id
FROM judged
