-- uses: upload_records
-- Every usable record of the uploaded game files.
SELECT *
FROM (
    SELECT league_id,
        wholes['Year'] AS season,
        if(texts['Date'] ~ '\d{4}-\d\d-\d\d', try_cast(texts['Date'] AS DATE), NULL) AS game_date,
        if(wholes['Wins'] = 1, texts['Team'], texts['Opponent']) AS winner,
        texts['Team'] AS team, texts['Opponent'] AS opponent, wholes['Wins'] AS wins,
        wholes['Seed'] AS team_seed, wholes['Opponent_Seed'] AS opp_seed,
        wholes['RPI'] AS team_rpi, wholes['Opponent_RPI'] AS opp_rpi,
        upload_id, record_no
    FROM upload_records
    WHERE kind = 'games' AND list_has_all(header, [
        'Team', 'Opponent', 'Date', 'Year', 'Wins', 'Seed', 'Opponent_Seed', 'RPI', 'Opponent_RPI'
    ])
)
WHERE season IS NOT NULL AND game_date IS NOT NULL AND winner IS NOT NULL
