-- uses: resolved_matchups
SELECT bracket_id, winner AS champion,
    count(*) AS n_models,
    list(model_name ORDER BY model_name) AS model_names,
    row_number() OVER (PARTITION BY bracket_id ORDER BY n_models DESC, winner) = 1 AS is_consensus
FROM resolved_matchups
WHERE round_no = 6
GROUP BY bracket_id, winner
