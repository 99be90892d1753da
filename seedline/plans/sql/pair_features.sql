-- uses: training_table_build
SELECT side_id, league_id, season,
    team_rpi - opp_rpi AS rpi,
    team_seed - opp_seed AS seed,
    team_luck - opp_luck AS luck,
    team_eff_rank - opp_eff_rank AS eff_rank,
    team_adj_o - opp_adj_o AS adj_o,
    team_adj_d - opp_adj_d AS adj_d,
    team_adj_t - opp_adj_t AS adj_t,
    team_sos_o - opp_sos_o AS sos_o,
    team_sos_d - opp_sos_d AS sos_d,
    team_ncsos_em - opp_ncsos_em AS ncsos_em,
    team_predictor - opp_predictor AS predictor,
    wins AS label,
    coalesce(wins IN (0, 1), false) AND (
        rpi + seed + luck + eff_rank + adj_o + adj_d + adj_t + sos_o + sos_d + ncsos_em + predictor
    ) IS NOT NULL AS complete,
    complete AND season < 2018 AS is_example
FROM training_table_build
