-- uses: game_scoring
-- The rank-sum form of the area under the curve, with tied chances sharing their mean rank.
WITH ranked AS (
    SELECT model_name, label,
        rank() OVER (PARTITION BY model_name ORDER BY round(p, 9))
            + (count(*) OVER (PARTITION BY model_name, round(p, 9)) - 1) / 2 AS mean_rank
    FROM game_scoring
)
SELECT model_name,
    count(*) FILTER (label = 1) AS n_wins,
    count(*) FILTER (label = 0) AS n_losses,
    (sum(mean_rank * label) - n_wins * (n_wins + 1) / 2) / nullif(n_wins * n_losses, 0) AS auc
FROM ranked
GROUP BY model_name
