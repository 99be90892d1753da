-- uses: bracket_validation, current_slots, real_winners, round_names
WITH advanced AS (
    SELECT bracket_id, round_no + 1 AS round_no, (matchup_no + 1) // 2 AS matchup_no,
        max(real_winner) FILTER (s.matchup_no % 2 = 1) AS team,
        max(real_winner) FILTER (s.matchup_no % 2 = 0) AS opponent
    FROM current_slots AS s
    JOIN bracket_validation USING (bracket_id, opening_round)
    LEFT JOIN real_winners USING (bracket_id, round_no, team, opponent)
    WHERE round_no = opening_round AND round_no < 6 AND status IN ('no_entry', 'no_rating', 'ok')
    GROUP BY 1, 2, 3
)
SELECT bracket_id, matchup_no, n.round_name, a.team, a.opponent, location_city, location_state, dow
FROM advanced AS a
JOIN round_names AS n USING (round_no)
LEFT JOIN current_slots USING (bracket_id, round_no, matchup_no)
