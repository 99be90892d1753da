-- uses: full_import_run
-- Until run 3 has finished, the last season has its games but no ratings.
SELECT run_no, league_id, season,
    if(rated, n_efficiency, 0) AS n_efficiency,
    if(rated, n_power, 0) AS n_power,
    n_games,
    if(rated, n_unmatched, n_games) AS n_unmatched,
    rated AND ok AS ok
FROM (
    SELECT *, run_no = 3 OR season < 2018 AS rated FROM full_import_run, range(1, 4) AS runs(run_no)
)
WHERE rated OR n_games > 0
