-- uses: alias_dictionary, game_names
WITH RECURSIVE links AS (
    SELECT league_id,
        unnest([alias_name, canonical_name]) AS member,
        unnest([canonical_name, alias_name]) AS neighbour
    FROM alias_dictionary
), reached AS (
    SELECT league_id, member AS name, member FROM links
    UNION
    SELECT league_id, name, neighbour FROM reached JOIN links USING (league_id, member)
)
SELECT r.league_id, r.name,
    min(member) AS cluster_name, count(*) AS n_names, count(g.name) AS n_game_names
FROM reached AS r LEFT JOIN game_names AS g ON g.league_id = r.league_id AND g.name = r.member
GROUP BY r.league_id, r.name
