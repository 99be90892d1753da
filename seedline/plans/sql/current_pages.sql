SELECT league_id, source, season, division_no, page_id, url, fetched_at, n_captures, n_usable
FROM (
    SELECT *,
        http_status = 200 AND html IS NOT NULL AS usable,
        count(*) OVER page AS n_captures,
        count(html) FILTER (http_status = 200) OVER page AS n_usable
    FROM rating_pages
    WHERE source IN ('efficiency', 'power') AND season BETWEEN 2003 AND 2018
    WINDOW page AS (PARTITION BY league_id, source, season, division_no)
)
WHERE usable
QUALIFY 1 = row_number() OVER (
    PARTITION BY league_id, source, season, division_no ORDER BY fetched_at DESC, page_id DESC
)
