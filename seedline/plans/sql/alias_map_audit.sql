-- uses: alias_dictionary, game_names
SELECT league_id, source, alias_name, canonical_name,
    (
        SELECT count(DISTINCT o.canonical_name) FROM name_aliases AS o
        WHERE o.league_id = d.league_id AND o.source = d.source AND o.alias_name = d.alias_name
    ) AS n_targets,
    count(*) OVER (PARTITION BY league_id, source, canonical_name) AS n_sharing,
    alias_name = canonical_name AS self_map,
    EXISTS (
        FROM alias_dictionary AS o
        WHERE o.league_id = d.league_id AND o.source = d.source
            AND o.alias_name = d.canonical_name AND o.canonical_name <> o.alias_name
    ) AS chained,
    EXISTS (FROM game_names AS g WHERE g.league_id = d.league_id AND g.name = d.canonical_name)
        AS target_in_games
FROM alias_dictionary AS d
