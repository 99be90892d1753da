WITH e AS (
    SELECT DISTINCT ON (league_id, season, team)
        rating_id, league_id, season, team, conference, eff_rank, wins, losses,
        if(isfinite(COLUMNS('^(adj_.*|luck|.*sos_.*)$')), COLUMNS('^(adj_.*|luck|.*sos_.*)$'), NULL)
            AS '\1'
    FROM stored_efficiency
    WHERE team IS NOT NULL
    ORDER BY rating_id DESC
), p AS (
    SELECT DISTINCT ON (league_id, season, team) * REPLACE (
        translate(sched, '()', '') AS sched, translate(sched_rank, '()', '') AS sched_rank
    )
    FROM stored_power
    WHERE team IS NOT NULL
    ORDER BY rating_id DESC
)
SELECT league_id, season, team,
    e.rating_id IS NOT NULL AS has_efficiency,
    p.rating_id IS NOT NULL AS has_power,
    conference, eff_rank, e.wins, e.losses,
    adj_em, adj_o, adj_d, adj_t, luck, sos_em, sos_o, sos_d, ncsos_em,
    if(isfinite(rating), rating, NULL) AS rating,
    p.wins AS power_wins,
    p.losses AS power_losses,
    if(regexp_full_match(sched, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), try_cast(sched AS DOUBLE), NULL)
        AS sched,
    if(regexp_full_match(sched_rank, '[+-]?[0-9]+'), try_cast(sched_rank AS BIGINT), NULL)
        AS sched_rank,
    wins_t1, losses_t1, wins_t2, losses_t2,
    if(isfinite(predictor), predictor, NULL) AS predictor,
    predictor_rank
FROM e FULL JOIN p USING (league_id, season, team)
