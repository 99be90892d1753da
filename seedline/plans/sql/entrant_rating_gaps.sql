-- uses: opening_sides
SELECT bracket_id, matchup_no, side, name,
    list_where(
        [
            'rpi', 'seed', 'luck', 'eff_rank', 'adj_o', 'adj_d', 'adj_t', 'sos_o', 'sos_d',
            'ncsos_em', 'predictor'
        ],
        [figure IS NULL FOR figure IN figures]
    ) AS missing
FROM opening_sides
WHERE list_count(figures) < 11
