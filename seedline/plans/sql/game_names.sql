-- The names that each league's reports use in either role.
SELECT league_id, team AS name FROM game_sides WHERE team IS NOT NULL
UNION
SELECT league_id, opponent FROM game_sides WHERE opponent IS NOT NULL
