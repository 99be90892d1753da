-- uses: uploaded_games, distinct_games
WITH updates AS (
    SELECT DISTINCT ON (league_id, season, game_date, winner) * EXCLUDE (record_no)
    FROM uploaded_games
    ORDER BY upload_id DESC, record_no DESC
)
SELECT updates.*, if(side_id IS NULL, 'inserted', 'updated') AS outcome
FROM updates LEFT JOIN distinct_games USING (league_id, season, game_date, winner)
UNION ALL
SELECT league_id, season, game_date, winner, team, opponent, wins,
    team_seed, opp_seed, team_rpi, opp_rpi, NULL, 'kept'
FROM distinct_games ANTI JOIN updates USING (league_id, season, game_date, winner)
