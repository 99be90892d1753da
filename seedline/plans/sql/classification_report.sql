-- uses: game_scoring
WITH classes AS (
    SELECT model_name, class,
        count(*) FILTER (label = class AND predicted = class) AS hits,
        count(*) FILTER (label = class) AS support,
        hits / greatest(count(*) FILTER (predicted = class), 1) AS prec,
        hits / greatest(support, 1) AS recall,
        if(hits = 0, 0, 2 * prec * recall / (prec + recall)) AS f1
    FROM (SELECT *, unnest([0, 1]) AS class FROM game_scoring)
    GROUP BY model_name, class
)
SELECT model_name, class::VARCHAR AS report_row, prec AS "precision", recall, f1, support
FROM classes
UNION ALL
SELECT model_name, 'micro', sum(hits) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM classes
GROUP BY model_name
UNION ALL
SELECT model_name, 'macro', avg(prec), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes
GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted',
    weighted_avg(prec, support), weighted_avg(recall, support), weighted_avg(f1, support),
    sum(support)::BIGINT
FROM classes
GROUP BY model_name
