-- uses: possible_matchups
-- Every valid bracket played to its end under every model.
WITH RECURSIVE picks AS MATERIALIZED (
    SELECT *, if(p > 0.5, team, opponent) AS winner FROM possible_matchups WHERE as_scheduled
), played AS (
    SELECT * FROM picks WHERE round_no = opening_round
    UNION ALL
    SELECT picks.*
    FROM (
        SELECT model_name, bracket_id, (matchup_no + 1) // 2 AS next_no,
            arg_min(winner, matchup_no) AS team, arg_max(winner, matchup_no) AS opponent
        FROM played
        GROUP BY ALL
    )
    JOIN picks USING (model_name, bracket_id, team, opponent)
)
SELECT model_name, bracket_id, round_no, matchup_no, team, opponent, p, winner FROM played
