-- uses: resolved_matchups, current_slots, round_names
SELECT bracket_id, round_no, matchup_no, n.round_name, r.team, r.opponent, p, winner,
    greatest(p, 1 - p) AS confidence,
    format(
        '{} defeats {} in the {} | {}',
        winner, if(p > 0.5, r.opponent, r.team), n.round_name, round(confidence, 2)::VARCHAR
    ) AS result_text,
    location_city
FROM resolved_matchups AS r
JOIN round_names AS n USING (round_no)
LEFT JOIN current_slots USING (bracket_id, round_no, matchup_no)
WHERE model_name = 'house'
