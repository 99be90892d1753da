-- uses: opening_sides
SELECT bracket_id, league_id, b.season, opening_round,
    count(DISTINCT matchup_no) AS n_matchups,
    CASE
        WHEN n_matchups = 0 THEN 'no_slots'
        WHEN n_matchups <> 2 ** (6 - opening_round)
            OR min(matchup_no) <> 1 OR max(matchup_no) <> n_matchups THEN 'bad_shape'
        WHEN count(DISTINCT name) < count(*) THEN 'bad_names'
        WHEN min(list_count(figures[:2])) < 2 THEN 'no_entry'
        WHEN min(list_count(figures)) < 11 THEN 'no_rating'
        ELSE 'ok'
    END AS status
FROM brackets AS b LEFT JOIN opening_sides USING (bracket_id)
GROUP BY bracket_id, league_id, b.season, opening_round
