-- uses: season_page_coverage
SELECT league_id, division_no, source, c.season, status,
    regexp_replace(url, '^(.*)' || newest.season, '\1' || c.season) AS url
FROM season_page_coverage AS c
LEFT JOIN (
    SELECT DISTINCT ON (league_id, division_no, source) league_id, division_no, source, season, url
    FROM rating_pages
    WHERE contains(url, season::VARCHAR)
    ORDER BY fetched_at DESC, page_id DESC
) AS newest USING (league_id, division_no, source)
WHERE status IN ('failed', 'missing')
