-- uses: efficiency_ratings_import
SELECT 'stored' AS origin, rating_id, NULL::BIGINT AS page_id, * EXCLUDE (rating_id, loaded_at)
FROM stored_efficiency
WHERE season <> 2018
UNION ALL BY NAME
SELECT 'reloaded' AS origin, * EXCLUDE (record_no)
FROM efficiency_ratings_import
WHERE season = 2018
