-- uses: pair_features, model_vectors
WITH listed AS (
    SELECT 'no_power' AS setting, label,
        [rpi, seed, luck, eff_rank, adj_o, adj_d, adj_t, sos_o, sos_d, ncsos_em, 0] AS features
    FROM pair_features
    UNION ALL
    SELECT 'no_efficiency', label, [rpi, seed, 0, 0, 0, 0, 0, 0, 0, 0, predictor] FROM pair_features
), usable AS MATERIALIZED (
    FROM listed WHERE label IN (0, 1) AND list_count(features) = len(features)
), classes AS (
    SELECT setting, model_name, class,
        count(*) FILTER (label = class AND predicted = class) AS hits,
        count(*) FILTER (label = class) AS support,
        hits / greatest(count(*) FILTER (predicted = class), 1) AS prec,
        hits / greatest(support, 1) AS recall,
        if(hits = 0, 0, 2 * prec * recall / (prec + recall)) AS f1
    FROM (
        SELECT setting, model_name, label, unnest([0, 1]) AS class,
            (intercept + list_dot_product(weights, features) > 0)::BIGINT AS predicted
        FROM usable, model_vectors
    )
    GROUP BY setting, model_name, class
)
SELECT setting, model_name, class::VARCHAR AS report_row, prec AS "precision", recall, f1, support
FROM classes
UNION ALL
SELECT setting, model_name, unnest(['micro', 'macro', 'weighted']),
    unnest([sum(hits) / sum(support), avg(prec), weighted_avg(prec, support)]),
    unnest([sum(hits) / sum(support), avg(recall), weighted_avg(recall, support)]),
    unnest([sum(hits) / sum(support), avg(f1), weighted_avg(f1, support)]),
    sum(support)::BIGINT
FROM classes
GROUP BY setting, model_name
