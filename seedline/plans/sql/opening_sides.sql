-- uses: current_slots, team_season_profiles
-- Both sides of every opening matchup, with their eleven values in feature order.
WITH sides AS (
    SELECT bracket_id, league_id, season, opening_round, matchup_no,
        unnest(['team', 'opponent']) AS side,
        unnest([team, opponent]) AS team
    FROM current_slots JOIN brackets USING (bracket_id)
    WHERE round_no = opening_round
), entries AS (
    SELECT DISTINCT ON (bracket_id, team) * FROM bracket_entrants ORDER BY entry_id DESC
)
SELECT bracket_id, season, opening_round, matchup_no, side, team AS name,
    [team_rpi, team_seed, luck, eff_rank, adj_o, adj_d, adj_t, sos_o, sos_d, ncsos_em, predictor]
        AS figures
FROM sides
LEFT JOIN entries USING (bracket_id, team)
LEFT JOIN team_season_profiles USING (league_id, season, team)
