-- uses: opening_sides, bracket_validation, model_vectors
-- Every ordered pair in every valid bracket under every model. Seats count from 0.
WITH seats AS (
    SELECT *, 2 * matchup_no - if(side = 'team', 2, 1) AS seat
    FROM opening_sides
    WHERE bracket_id IN (SELECT bracket_id FROM bracket_validation WHERE status = 'ok')
)
SELECT model_name, bracket_id, t.opening_round, t.name AS team, o.name AS opponent,
    t.seat < o.seat AS as_scheduled,
    1 / (1 + exp(-intercept - list_sum(
        [weights[i] * (t.figures[i] - o.figures[i]) FOR i IN range(1, 12)]
    ))) AS p,
    len([depth FOR depth IN range(1, 7) IF t.seat >> depth <> o.seat >> depth]) AS wins_needed,
    t.opening_round + wins_needed AS round_no,
    (t.seat >> (wins_needed + 1)) + 1 AS matchup_no
FROM seats AS t JOIN seats AS o USING (bracket_id), model_vectors
WHERE t.seat <> o.seat
