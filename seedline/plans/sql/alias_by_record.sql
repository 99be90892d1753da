-- uses: team_season_profiles
WITH pairs AS (
    SELECT league_id, e.team AS efficiency_name, p.team AS power_name,
        count(*) AS n_seasons, max(season) AS last_season
    FROM team_season_profiles AS e JOIN team_season_profiles AS p USING (league_id, season)
    WHERE NOT e.has_power AND NOT p.has_efficiency
        AND e.wins = p.power_wins AND e.losses = p.power_losses
    GROUP BY ALL
)
SELECT *,
    NOT EXISTS (
        FROM pairs AS o
        WHERE o.league_id = s.league_id AND o.n_seasons >= s.n_seasons
            AND (o.efficiency_name = s.efficiency_name) <> (o.power_name = s.power_name)
    ) AS unrivalled
FROM pairs AS s
