-- uses: pair_features, model_vectors
-- Every complete game's margin under every model, as listed and with the sides swapped.
SELECT model_name, side_id, league_id, season, label,
    list_dot_product(
        weights, [rpi, seed, luck, eff_rank, adj_o, adj_d, adj_t, sos_o, sos_d, ncsos_em, predictor]
    ) AS weighted,
    intercept + weighted AS margin,
    intercept - weighted AS swapped
FROM pair_features, model_vectors
WHERE complete
