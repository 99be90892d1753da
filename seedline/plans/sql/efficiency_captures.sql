-- uses: page_text_extraction
-- The cell and link texts of every usable efficiency capture.
SELECT page_id, league_id, season, division_no, fetched_at,
    [token FOR token IN cell.tokens IF token <> ' '] AS cells,
    link.tokens AS links,
    len(cells) >= 11 AND len(cells) % 11 = 0 AND len(links) % 2 = 0 AS sound,
    greatest(len(cells) // 11, len(links) // 2) AS n_rows
FROM rating_pages
JOIN page_text_extraction AS cell USING (page_id)
JOIN page_text_extraction AS link USING (page_id)
WHERE source = 'efficiency' AND http_status = 200
    AND cell.selector = 'cell' AND link.selector = 'link'
