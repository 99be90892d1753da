-- uses: distinct_games, stored_ratings
WITH sides AS (
    SELECT side_id, league_id, game_date,
        unnest(['team', 'opp']) AS side, unnest([team, opponent]) AS name
    FROM distinct_games
    WHERE season > 2002
), usable AS (
    SELECT side_id, side || '_' || source AS slot, rating_id, (loaded_at, rating_id) AS recency
    FROM sides AS s
    LEFT JOIN stored_ratings AS r
        ON r.league_id = s.league_id AND r.team = s.name AND r.loaded_at < s.game_date::TIMESTAMP
), chosen AS (
    SELECT side_id,
        arg_max(rating_id, recency) FILTER (slot = 'team_efficiency') AS team_efficiency_id,
        arg_max(rating_id, recency) FILTER (slot = 'opp_efficiency') AS opp_efficiency_id,
        arg_max(rating_id, recency) FILTER (slot = 'team_power') AS team_power_id,
        arg_max(rating_id, recency) FILTER (slot = 'opp_power') AS opp_power_id
    FROM usable
    GROUP BY side_id
), differences AS (
    SELECT chosen.*,
        te.luck - oe.luck AS luck,
        te.eff_rank - oe.eff_rank AS eff_rank,
        te.adj_o - oe.adj_o AS adj_o,
        te.adj_d - oe.adj_d AS adj_d,
        te.adj_t - oe.adj_t AS adj_t,
        te.sos_o - oe.sos_o AS sos_o,
        te.sos_d - oe.sos_d AS sos_d,
        te.ncsos_em - oe.ncsos_em AS ncsos_em,
        tp.predictor - op.predictor AS predictor
    FROM chosen
    LEFT JOIN stored_efficiency AS te ON te.rating_id = team_efficiency_id
    LEFT JOIN stored_efficiency AS oe ON oe.rating_id = opp_efficiency_id
    LEFT JOIN stored_power AS tp ON tp.rating_id = team_power_id
    LEFT JOIN stored_power AS op ON op.rating_id = opp_power_id
)
SELECT if(isfinite(COLUMNS('.*')), COLUMNS('.*'), NULL) AS '\0' FROM differences
