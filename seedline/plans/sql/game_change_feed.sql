-- uses: late_games_merge, distinct_games
SELECT league_id, season, game_date, winner, team, opponent, wins,
    team_seed, opp_seed, team_rpi, opp_rpi, sum(change)::BIGINT AS change
FROM (
    SELECT *, 1 AS change FROM late_games_merge
    UNION ALL BY NAME
    SELECT *, -1 AS change FROM distinct_games
)
GROUP BY ALL
HAVING sum(change) != 0
