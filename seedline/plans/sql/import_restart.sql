-- uses: current_pages, stream_ratings_refresh
SELECT p.source, p.season,
    count(DISTINCT page_id) AS n_pages,
    count(*) FILTER (record_no IS NULL) AS n_rejected,
    count(record_no) AS n_rows,
    count(DISTINCT (p.league_id, team)) FILTER (team IS NOT NULL) AS n_teams,
    if(p.season <= 2010, 1, 2)::BIGINT AS run_no
FROM current_pages AS p LEFT JOIN stream_ratings_refresh USING (page_id)
GROUP BY p.source, p.season
