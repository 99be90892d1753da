-- uses: opening_sides, model_vectors
-- The opening matchups that have all values, with their differences and the default model.
SELECT bracket_id, matchup_no, t.season, t.name AS team, o.name AS opponent,
    t.figures[2]::BIGINT AS team_seed, o.figures[2]::BIGINT AS opp_seed,
    [t.figures[i] - o.figures[i] FOR i IN range(1, 12)] AS differences,
    intercept, weights
FROM opening_sides AS t JOIN opening_sides AS o USING (bracket_id, matchup_no), model_vectors
WHERE t.side = 'team' AND o.side = 'opponent' AND model_name = 'house'
    AND list_count(t.figures) = 11 AND list_count(o.figures) = 11
