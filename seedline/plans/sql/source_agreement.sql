-- uses: team_season_profiles
SELECT league_id, season,
    count(*) FILTER (has_efficiency AND has_power) AS n_both,
    count(*) FILTER (has_efficiency AND NOT has_power) AS n_efficiency_only,
    count(*) FILTER (has_power AND NOT has_efficiency) AS n_power_only,
    count(*) FILTER (wins <> power_wins OR losses <> power_losses) AS n_record_conflicts,
    CASE WHEN regr_count(adj_em, predictor) >= 3
        AND count(DISTINCT adj_em) FILTER (predictor IS NOT NULL) > 1
        AND count(DISTINCT predictor) FILTER (adj_em IS NOT NULL) > 1
    THEN corr(adj_em, predictor) END AS correlation
FROM team_season_profiles
GROUP BY league_id, season
