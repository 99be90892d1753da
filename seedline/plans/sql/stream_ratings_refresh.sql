-- uses: efficiency_ratings_import, power_ratings_import
SELECT page_id, record_no, source, league_id, season, division_no, team, wins, losses, strength
FROM (
    SELECT page_id, record_no, team, wins, losses, adj_em AS strength FROM efficiency_ratings_import
    UNION ALL
    SELECT page_id, record_no, team, wins, losses, predictor FROM power_ratings_import
)
JOIN rating_pages USING (page_id)
