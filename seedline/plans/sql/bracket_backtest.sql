-- uses: bracket_resolution, distinct_games
SELECT bracket_id, round_no, season,
    len(picked) AS n_picks,
    coalesce(len(won), 0) AS n_real,
    coalesce(len(list_intersect(picked, won)), 0) AS n_correct,
    sum(n_correct) OVER (PARTITION BY bracket_id ORDER BY round_no)::BIGINT AS total_correct
FROM (
    SELECT bracket_id, round_no, round_name, list(winner) AS picked
    FROM bracket_resolution
    GROUP BY ALL
)
JOIN brackets USING (bracket_id)
LEFT JOIN (
    SELECT bracket_id, round_name, list(DISTINCT winner) AS won FROM distinct_games GROUP BY ALL
) USING (bracket_id, round_name)
