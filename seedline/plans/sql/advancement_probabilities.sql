-- uses: possible_matchups
WITH RECURSIVE duels AS MATERIALIZED (
    SELECT bracket_id, opening_round, round_no,
        unnest([team, opponent]) AS name,
        unnest([opponent, team]) AS rival,
        unnest([p, 1 - p]) AS beats_rival
    FROM possible_matchups
    WHERE as_scheduled AND model_name = 'house'
), chances AS (
    SELECT bracket_id, name AS team, round_no, beats_rival AS p_win
    FROM duels
    WHERE round_no = opening_round
    UNION ALL
    SELECT d.bracket_id, d.name, d.round_no, sum(own.p_win * other.p_win * d.beats_rival)
    FROM chances AS own
    JOIN duels AS d
        ON d.bracket_id = own.bracket_id AND d.name = own.team AND d.round_no = own.round_no + 1
    JOIN chances AS other ON other.bracket_id = d.bracket_id AND other.team = d.rival
    GROUP BY ALL
)
SELECT * FROM chances
