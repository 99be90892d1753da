-- uses: efficiency_captures, efficiency_rows
WITH revised AS (
    SELECT ids[1] AS new_page_id, ids[2] AS old_page_id
    FROM (
        SELECT list(page_id ORDER BY fetched_at DESC, page_id DESC) AS ids
        FROM efficiency_captures
        WHERE sound
        GROUP BY league_id, season, division_no
        HAVING count(*) > 1
    )
), listed AS (
    SELECT DISTINCT ON (page_id, team)
        new_page_id, old_page_id, page_id, team AS name, eff_rank, adj_em
    FROM efficiency_rows JOIN revised ON page_id IN (new_page_id, old_page_id)
    WHERE team IS NOT NULL
    ORDER BY record_no DESC
)
SELECT new_page_id, name, old_page_id,
    CASE
        WHEN a.page_id IS NULL THEN 'added'
        WHEN b.page_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS outcome,
    a.eff_rank AS old_rank, b.eff_rank AS new_rank, a.adj_em AS old_adj_em, b.adj_em AS new_adj_em
FROM (FROM listed WHERE page_id = old_page_id) AS a
FULL JOIN (FROM listed WHERE page_id = new_page_id) AS b USING (new_page_id, old_page_id, name)
WHERE outcome <> 'changed'
    OR a.eff_rank IS DISTINCT FROM b.eff_rank
    OR a.adj_em IS DISTINCT FROM b.adj_em
