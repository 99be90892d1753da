-- uses: opening_round_picks
SELECT season,
    row_number() OVER (
        PARTITION BY season ORDER BY round(upset_chance, 9) DESC, bracket_id, matchup_no
    ) AS pick_no,
    bracket_id, matchup_no, underdog, favourite, seed_gap, upset_chance
FROM (
    SELECT *,
        if(team_seed > opp_seed, team, opponent) AS underdog,
        if(team_seed > opp_seed, opponent, team) AS favourite,
        abs(team_seed - opp_seed) AS seed_gap,
        if(team_seed > opp_seed, p, 1 - p) AS upset_chance
    FROM opening_round_picks
    WHERE team_seed <> opp_seed
)
QUALIFY pick_no <= 20
