-- uses: keyed_reports
SELECT side_id, league_id, season, game_date, winner, bracket_id, round_name, team, opponent, wins,
    team_seed, opp_seed, team_rpi, opp_rpi,
    count(*) OVER game AS n_rows,
    count(DISTINCT side_id) OVER game AS n_reports
FROM keyed_reports
WINDOW game AS (PARTITION BY league_id, season, game_date, winner)
QUALIFY row_number() OVER (game ORDER BY side_id) = 1
