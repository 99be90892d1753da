-- uses: distinct_games, round_names
SELECT round_no,
    least(team_seed, opp_seed) AS better_seed,
    greatest(team_seed, opp_seed) AS worse_seed,
    count(*) AS n_games,
    count(*) FILTER (if(wins = 1, team_seed > opp_seed, opp_seed > team_seed)) AS n_upsets,
    n_upsets / n_games AS upset_rate
FROM distinct_games JOIN round_names USING (round_name)
WHERE wins IN (0, 1) AND team_seed <> opp_seed
GROUP BY round_no, better_seed, worse_seed
