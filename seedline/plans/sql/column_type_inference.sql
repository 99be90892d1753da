-- uses: efficiency_captures, current_pages
WITH page_values AS (
    SELECT page_id, league_id, season, unnest(cells) AS value, unnest(range(len(cells))) AS place
    FROM efficiency_captures
    WHERE sound AND page_id IN (SELECT page_id FROM current_pages)
), page_columns AS (
    SELECT page_id, league_id, season,
        [
            'eff_rank', 'win_loss', 'adj_em', 'adj_o', 'adj_d', 'adj_t', 'luck', 'sos_em', 'sos_o',
            'sos_d', 'ncsos_em'
        ][place % 11 + 1] AS field,
        count(*) AS n_values,
        count(*) FILTER (NOT regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
            AS n_not_numeric,
        bool_and(regexp_full_match(value, '[+-]?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL)
            AS whole
    FROM page_values
    GROUP BY ALL
)
SELECT page_id, field, n_values, n_not_numeric,
    CASE WHEN whole THEN 'bigint' WHEN n_not_numeric = 0 THEN 'double' ELSE 'string' END
        AS page_type,
    CASE
        WHEN bool_and(whole) OVER league_season THEN 'bigint'
        WHEN sum(n_not_numeric) OVER league_season = 0 THEN 'double'
        ELSE 'string'
    END AS season_type
FROM page_columns
WINDOW league_season AS (PARTITION BY league_id, season, field)
