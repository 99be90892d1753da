-- uses: possible_matchups
SELECT bracket_id, team, opponent, p, round_no AS meeting_round
FROM possible_matchups
WHERE model_name = 'house'
