-- uses: team_season_profiles
WITH margins AS (
    SELECT g.received_at, g.wins,
        CASE WHEN g.wins IN (0, 1) THEN intercept
            + w_rpi * (team_rpi - opp_rpi) + w_seed * (team_seed - opp_seed)
            + w_luck * (t.luck - o.luck) + w_eff_rank * (t.eff_rank - o.eff_rank)
            + w_adj_o * (t.adj_o - o.adj_o) + w_adj_d * (t.adj_d - o.adj_d)
            + w_adj_t * (t.adj_t - o.adj_t) + w_sos_o * (t.sos_o - o.sos_o)
            + w_sos_d * (t.sos_d - o.sos_d) + w_ncsos_em * (t.ncsos_em - o.ncsos_em)
            + w_predictor * (t.predictor - o.predictor)
        END AS margin
    FROM (SELECT DISTINCT * FROM game_sides) AS g
    LEFT JOIN team_season_profiles AS t
        ON t.league_id = g.league_id AND t.season = g.season AND t.team = g.team
    LEFT JOIN team_season_profiles AS o
        ON o.league_id = g.league_id AND o.season = g.season AND o.team = g.opponent, scoring_models
    WHERE model_name = 'house'
)
SELECT received_at::DATE AS received_date,
    count(*) AS n_reports,
    count(margin) AS n_scored,
    count(*) FILTER ((margin > 0) = (wins = 1)) AS n_correct,
    avg((1 / (1 + exp(-margin)) - wins) ** 2) AS brier
FROM margins
GROUP BY received_date
