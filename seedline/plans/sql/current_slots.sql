-- uses: round_names
-- The latest entry for each matchup of a known round.
SELECT DISTINCT ON (bracket_id, round_no, matchup_no) *,
    min(round_no) OVER (PARTITION BY bracket_id) AS opening_round
FROM bracket_slots JOIN round_names USING (round_name)
WHERE matchup_no IS NOT NULL
ORDER BY slot_id DESC
