-- Each stored model's weights as a list in feature order.
SELECT model_name, intercept,
    [
        w_rpi, w_seed, w_luck, w_eff_rank, w_adj_o, w_adj_d, w_adj_t, w_sos_o, w_sos_d, w_ncsos_em,
        w_predictor
    ] AS weights
FROM scoring_models
