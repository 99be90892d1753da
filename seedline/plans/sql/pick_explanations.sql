-- uses: scorable_openings
SELECT bracket_id, matchup_no, feature, difference,
    difference * weight AS contribution,
    CASE WHEN contribution > 0 THEN team WHEN contribution < 0 THEN opponent END AS favours
FROM (
    SELECT *, unnest(differences) AS difference, unnest(weights) AS weight,
        unnest([
            'rpi', 'seed', 'luck', 'eff_rank', 'adj_o', 'adj_d', 'adj_t', 'sos_o', 'sos_d',
            'ncsos_em', 'predictor'
        ]) AS feature
    FROM scorable_openings
)
