-- uses: distinct_games, team_season_profiles
SELECT g.side_id, g.league_id, g.season, g.game_date, g.team, g.opponent, g.wins,
    g.team_seed, g.opp_seed, g.team_rpi, g.opp_rpi,
    t.conference AS team_conference, t.eff_rank AS team_eff_rank, t.adj_em AS team_adj_em,
    t.adj_o AS team_adj_o, t.adj_d AS team_adj_d, t.adj_t AS team_adj_t, t.luck AS team_luck,
    t.sos_em AS team_sos_em, t.sos_o AS team_sos_o, t.sos_d AS team_sos_d,
    t.ncsos_em AS team_ncsos_em, t.rating AS team_rating, t.predictor AS team_predictor,
    o.conference AS opp_conference, o.eff_rank AS opp_eff_rank, o.adj_em AS opp_adj_em,
    o.adj_o AS opp_adj_o, o.adj_d AS opp_adj_d, o.adj_t AS opp_adj_t, o.luck AS opp_luck,
    o.sos_em AS opp_sos_em, o.sos_o AS opp_sos_o, o.sos_d AS opp_sos_d,
    o.ncsos_em AS opp_ncsos_em, o.rating AS opp_rating, o.predictor AS opp_predictor
FROM distinct_games AS g
LEFT JOIN team_season_profiles AS t
    ON t.league_id = g.league_id AND t.season = g.season AND t.team = g.team
LEFT JOIN team_season_profiles AS o
    ON o.league_id = g.league_id AND o.season = g.season AND o.team = g.opponent
WHERE g.season > 2002
