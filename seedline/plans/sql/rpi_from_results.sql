-- uses: distinct_games
WITH played AS (
    SELECT league_id, season,
        unnest([team, opponent]) AS name,
        unnest([opponent, team]) AS rival,
        unnest([wins, 1 - wins]) AS won
    FROM distinct_games
    WHERE round_name = 'Qualifying' AND wins IN (0, 1) AND team != opponent
), schedules AS (
    SELECT league_id, season, name, count(*) AS n_games, avg(won) AS wp, avg((
        SELECT avg(o.won)
        FROM played AS o
        WHERE o.league_id = g.league_id AND o.season = g.season
            AND o.name = g.rival AND o.rival != g.name
    )) AS owp
    FROM played AS g
    GROUP BY league_id, season, name
), further AS (
    SELECT g.league_id, g.season, g.name, avg(owp) AS oowp
    FROM played AS g
    JOIN schedules AS s ON s.league_id = g.league_id AND s.season = g.season AND s.name = g.rival
    GROUP BY ALL
)
SELECT league_id, season, name AS team, n_games, wp, owp, oowp,
    if(n_games >= 3, 0.25 * wp + 0.5 * owp + 0.25 * oowp, NULL) AS rpi_value,
    CASE WHEN rpi_value IS NOT NULL THEN rank() OVER (
        PARTITION BY league_id, season ORDER BY round(rpi_value, 9) DESC NULLS LAST
    ) END AS rpi_rank
FROM schedules JOIN further USING (league_id, season, name)
