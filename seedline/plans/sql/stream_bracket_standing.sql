-- uses: round_names
SELECT bracket_id, name AS team,
    count(DISTINCT round_no) FILTER (won) AS rounds_won,
    max(round_no) AS last_round,
    CASE
        WHEN NOT bool_and(won) THEN 'out'
        WHEN bool_or(won AND round_no = 6) THEN 'champion'
        ELSE 'alive'
    END AS standing
FROM (
    SELECT bracket_id, round_no,
        unnest([team, opponent]) AS name, unnest([wins = 1, wins = 0]) AS won
    FROM game_sides JOIN round_names USING (round_name)
    WHERE bracket_id IS NOT NULL AND wins IN (0, 1) AND team <> opponent
)
GROUP BY bracket_id, name
