-- uses: pair_features
WITH observations AS (
    SELECT side_id,
        unnest(range(12)) AS place,
        unnest([
            'rpi', 'seed', 'luck', 'eff_rank', 'adj_o', 'adj_d', 'adj_t', 'sos_o', 'sos_d',
            'ncsos_em', 'predictor', 'label'
        ]) AS name,
        unnest([
            rpi, seed, luck, eff_rank, adj_o, adj_d, adj_t, sos_o, sos_d, ncsos_em, predictor, label
        ]) AS value
    FROM pair_features
    WHERE is_example
)
SELECT a.name AS variable_a, b.name AS variable_b,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation,
    count(*) AS n_examples
FROM observations AS a JOIN observations AS b ON a.side_id = b.side_id AND a.place < b.place
GROUP BY a.name, b.name
