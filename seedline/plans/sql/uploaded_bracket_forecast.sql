-- uses: matchup_files_import, entrant_files_import, team_season_profiles, model_vectors
WITH RECURSIVE openings AS (
    FROM matchup_files_import QUALIFY round_no = min(round_no) OVER (PARTITION BY bracket_id)
), seats AS MATERIALIZED (
    SELECT bracket_id, season, round_no, matchup_no, seat, team AS name,
        [luck, eff_rank, adj_o, adj_d, adj_t, sos_o, sos_d, ncsos_em, predictor] AS ratings,
        [team_rpi, team_seed]::DOUBLE[] || ratings AS as_team,
        [opp_rpi, opp_seed]::DOUBLE[] || ratings AS as_opponent
    FROM (
        SELECT * REPLACE (unnest([team, opponent]) AS team),
            unnest([2 * matchup_no - 1, 2 * matchup_no]) AS seat
        FROM openings
    )
    LEFT JOIN entrant_files_import USING (bracket_id, team)
    LEFT JOIN team_season_profiles USING (league_id, season, team)
), playable AS (
    SELECT bracket_id
    FROM seats
    GROUP BY bracket_id, round_no
    HAVING count(*) = 2 ** (7 - round_no) AND min(matchup_no) = 1 AND 2 * max(matchup_no) = count(*)
        AND count(DISTINCT season) = 1 AND count(DISTINCT name) = count(*)
        AND min(list_count(as_team || as_opponent)) = 22
), played AS (
    -- Each entrant starts as the winner of a matchup of its own, a round before the opening.
    SELECT bracket_id, round_no - 1 AS round_no, seat AS matchup_no,
        name AS team, name AS opponent, NULL::DOUBLE AS p, name AS winner
    FROM seats SEMI JOIN playable USING (bracket_id)
    UNION ALL
    SELECT a.bracket_id, a.round_no + 1, b.matchup_no // 2, t.name, o.name,
        1 / (1 + exp(-intercept - list_sum(
            [weights[i] * (t.as_team[i] - o.as_opponent[i]) FOR i IN range(1, 12)]
        ))) AS chance,
        if(chance > 0.5, t.name, o.name)
    FROM played AS a
    JOIN played AS b ON b.bracket_id = a.bracket_id AND b.matchup_no = a.matchup_no + 1
    JOIN seats AS t ON t.bracket_id = a.bracket_id AND t.name = a.winner
    JOIN seats AS o ON o.bracket_id = b.bracket_id AND o.name = b.winner, model_vectors
    WHERE a.matchup_no % 2 = 1 AND model_name = 'house'
)
SELECT * FROM played WHERE p IS NOT NULL
