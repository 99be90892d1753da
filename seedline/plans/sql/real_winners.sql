-- uses: distinct_games, round_names
-- The real winner of each knockout meeting, under both orders of its names.
SELECT bracket_id, round_no, names[1] AS team, names[2] AS opponent,
    arg_min(winner, side_id) AS real_winner
FROM (SELECT *, unnest([[team, opponent], [opponent, team]]) AS names FROM distinct_games)
JOIN round_names USING (round_name)
GROUP BY bracket_id, round_no, names
