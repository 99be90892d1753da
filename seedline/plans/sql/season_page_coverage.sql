SELECT league_id, division_no, source, season,
    count(page_id) AS n_captures,
    CASE
        WHEN count(html) FILTER (http_status = 200) > 0 THEN 'ok'
        WHEN count(page_id) > 0 THEN 'failed'
        WHEN season < first_season THEN 'before_start'
        ELSE 'missing'
    END AS status,
    max(fetched_at) AS last_attempt
FROM (
    SELECT *, unnest(range(2003, 2019)) AS season
    FROM (
        SELECT league_id, division_no, min(season) AS first_season,
            unnest(['efficiency', 'power']) AS source
        FROM rating_pages
        GROUP BY league_id, division_no
    )
)
LEFT JOIN rating_pages USING (league_id, division_no, source, season)
GROUP BY league_id, division_no, source, season, first_season
