-- uses: power_ratings_import
WITH target AS (
    SELECT DISTINCT ON (league_id, season, team) *
    FROM stored_power
    WHERE team IS NOT NULL
    ORDER BY rating_id DESC
), updates AS (
    SELECT DISTINCT ON (league_id, season, team) *
    FROM power_ratings_import
    WHERE team IS NOT NULL
    ORDER BY page_id DESC, record_no DESC
)
SELECT league_id, season, team, u.rating, u.wins, u.losses, u.predictor, u.predictor_rank,
    t.predictor AS previous_predictor,
    if(t.rating_id IS NULL, 'inserted', 'updated') AS outcome
FROM updates AS u LEFT JOIN target AS t USING (league_id, season, team)
UNION ALL
SELECT league_id, season, team, rating, wins, losses, predictor, predictor_rank, predictor, 'kept'
FROM target ANTI JOIN updates USING (league_id, season, team)
