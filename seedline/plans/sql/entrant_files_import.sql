-- uses: upload_records
WITH listed AS (
    SELECT DISTINCT ON (bracket_id, kind, team)
        bracket_id, kind, texts[wanted[1]] AS team,
        wholes[wanted[2]] AS seed, wholes[wanted[3]] AS rpi
    FROM upload_records
    JOIN (VALUES
        ('team_data', ['Team', 'Team_Seed', 'Team_RPI']),
        ('opponent_data', ['Opponent', 'Opp_Seed', 'Opp_RPI'])
    ) AS layouts (kind, wanted) USING (kind)
    WHERE is_newest AND bracket_id IS NOT NULL AND list_has_all(header, wanted) AND team IS NOT NULL
    ORDER BY record_no DESC
)
SELECT bracket_id, team,
    t.seed AS team_seed, t.rpi AS team_rpi, o.seed AS opp_seed, o.rpi AS opp_rpi,
    t.kind IS NOT NULL AND o.kind IS NOT NULL
        AND t.seed IS NOT DISTINCT FROM o.seed AND t.rpi IS NOT DISTINCT FROM o.rpi AS files_agree
FROM (FROM listed WHERE kind = 'team_data') AS t
FULL JOIN (FROM listed WHERE kind = 'opponent_data') AS o USING (bracket_id, team)
