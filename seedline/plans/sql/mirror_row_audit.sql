WITH sides AS (
    SELECT DISTINCT side_id, league_id, season, game_date, team, wins,
        least(team, opponent) AS name_a,
        greatest(team, opponent) AS name_b,
        if(wins = 1, team, opponent) AS winner,
        unnest([team, opponent]) AS name,
        unnest([team_seed, opp_seed]) AS seed,
        unnest([team_rpi, opp_rpi]) AS rpi
    FROM game_sides
    WHERE season IS NOT NULL AND game_date IS NOT NULL AND team IS NOT NULL AND opponent IS NOT NULL
)
SELECT league_id, season, game_date, name_a, name_b,
    CASE
        WHEN name_a = name_b THEN 'self_game'
        WHEN bool_or(wins IS NULL OR wins NOT IN (0, 1)) THEN 'bad_result'
        WHEN count(DISTINCT team) = 1 THEN 'one_sided'
        WHEN count(DISTINCT winner) > 1 THEN 'result_conflict'
        WHEN 1 < greatest(
            count(DISTINCT seed) FILTER (name = name_a), count(DISTINCT rpi) FILTER (name = name_a),
            count(DISTINCT seed) FILTER (name = name_b), count(DISTINCT rpi) FILTER (name = name_b)
        ) THEN 'detail_conflict'
        WHEN count(DISTINCT side_id) > 2 THEN 'repeated'
    END AS problem,
    count(DISTINCT side_id) AS n_reports
FROM sides
GROUP BY league_id, season, game_date, name_a, name_b
HAVING problem IS NOT NULL
