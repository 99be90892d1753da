SELECT DISTINCT w.side_id AS winner_side_id, l.side_id AS loser_side_id, league_id, game_date,
    w.team AS winner, w.opponent AS loser,
    greatest(w.received_at, l.received_at) AS confirmed_at
FROM game_sides AS w JOIN game_sides AS l USING (league_id, season, game_date)
WHERE w.wins = 1 AND l.wins = 0 AND w.team = l.opponent AND w.opponent = l.team
    AND l.received_at
        BETWEEN w.received_at - INTERVAL 24 HOURS AND w.received_at + INTERVAL 24 HOURS
