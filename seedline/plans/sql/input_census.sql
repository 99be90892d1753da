SELECT table_name, season, count(*) AS n_rows
FROM (
    SELECT 'game_sides' AS table_name, season FROM game_sides
    UNION ALL SELECT 'stored_efficiency', season FROM stored_efficiency
    UNION ALL SELECT 'stored_power', season FROM stored_power
)
GROUP BY table_name, season
