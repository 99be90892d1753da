-- uses: possible_matchups, real_winners
WITH RECURSIVE picks AS MATERIALIZED (
    SELECT *, coalesce(real_winner, if(p > 0.5, team, opponent)) AS winner
    FROM possible_matchups
    LEFT JOIN (FROM real_winners WHERE round_no <= 4) USING (bracket_id, round_no, team, opponent)
    WHERE as_scheduled AND model_name = 'house'
), reached AS (
    SELECT * FROM picks WHERE round_no = opening_round
    UNION ALL
    SELECT picks.*
    FROM (
        SELECT bracket_id, (matchup_no + 1) // 2 AS next_no,
            arg_min(winner, matchup_no) AS team, arg_max(winner, matchup_no) AS opponent
        FROM reached
        GROUP BY ALL
    )
    JOIN picks USING (bracket_id, team, opponent)
)
SELECT bracket_id, round_no, matchup_no, team, opponent, p, winner,
    real_winner IS NOT NULL AS played
FROM reached
