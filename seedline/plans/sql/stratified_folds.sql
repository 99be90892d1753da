-- uses: pair_features
SELECT side_id, label, ntile(3) OVER (PARTITION BY label ORDER BY side_id) - 1 AS fold
FROM pair_features
WHERE is_example
