-- uses: scorable_openings
SELECT bracket_id, matchup_no,
    row_number() OVER (PARTITION BY bracket_id ORDER BY matchup_no) AS line_no,
    season, team, opponent, team_seed, opp_seed,
    1 / (1 + exp(-intercept - list_dot_product(weights, differences))) AS p,
    if(p > 0.5, team, opponent) AS winner,
    greatest(p, 1 - p) AS confidence
FROM scorable_openings
