-- uses: upload_records, round_names
SELECT DISTINCT ON (bracket_id, round_no, matchup_no)
    bracket_id, round_no, wholes['matchup_id'] AS matchup_no, league_id, wholes['Year'] AS season,
    texts['Team'] AS team, texts['Opponent'] AS opponent,
    texts['Location_City'] AS location_city, texts['Location_State'] AS location_state,
    texts['DOW'] AS dow
FROM upload_records JOIN round_names ON round_name = texts['Round']
WHERE kind = 'matchups' AND is_newest AND bracket_id IS NOT NULL
    AND matchup_no IS NOT NULL AND season IS NOT NULL
    AND list_has_all(header, ['Team', 'Opponent', 'Location_City', 'Location_State', 'DOW'])
ORDER BY record_no DESC
