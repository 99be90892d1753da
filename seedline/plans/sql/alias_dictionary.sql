SELECT league_id, source, alias_name,
    arg_max(canonical_name, alias_id) AS canonical_name,
    max(alias_id) AS alias_id,
    count(*) AS n_lines
FROM name_aliases
WHERE alias_name IS NOT NULL AND canonical_name IS NOT NULL
GROUP BY league_id, source, alias_name
