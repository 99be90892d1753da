-- uses: team_season_profiles, training_table_build
WITH outside AS (
    SELECT league_id, season,
        if(wins = 1, team_conference, opp_conference) AS winning,
        if(wins = 1, opp_conference, team_conference) AS losing
    FROM training_table_build
    WHERE wins IN (0, 1) AND team_conference <> opp_conference
)
SELECT league_id, season, conference,
    count(*) AS n_teams,
    avg(adj_o) AS mean_adj_o,
    avg(adj_d) AS mean_adj_d,
    first(team ORDER BY adj_em DESC, team) FILTER (adj_em IS NOT NULL) AS best_team,
    (
        SELECT count(*) FROM outside AS o
        WHERE o.league_id = p.league_id AND o.season = p.season AND o.winning = p.conference
    ) AS outside_wins,
    (
        SELECT count(*) FROM outside AS o
        WHERE o.league_id = p.league_id AND o.season = p.season AND o.losing = p.conference
    ) AS outside_losses
FROM team_season_profiles AS p
WHERE conference IS NOT NULL
GROUP BY league_id, season, conference
