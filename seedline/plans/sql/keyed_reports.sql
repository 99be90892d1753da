-- The reports that belong to a game, with its winner.
SELECT *, CASE WHEN wins = 1 THEN team ELSE opponent END AS winner
FROM game_sides
WHERE winner IS NOT NULL AND season IS NOT NULL AND game_date IS NOT NULL
