-- uses: power_marker_records
-- The typed rows of every sound power capture, with names as printed.
WITH records AS (
    SELECT page_id, record_no, league_id, season, complete,
        chunks[1].replace('=', '').replace('&nbsp', '') AS unmarked,
        if(season <= 2013, translate(unmarked, '$*', ''), unmarked) AS ranked_name,
        [regexp_extract_all(chunk, '[^\s\pZ]+') FOR chunk IN chunks] AS fields,
        fields[3] AS results,
        fields[CASE WHEN season <= 2013 THEN 4 WHEN season <= 2015 THEN 7 ELSE 5 END] AS forecast
    FROM power_marker_records JOIN rating_pages USING (page_id)
), typed AS (
    SELECT *,
        trim(ranked_name, E' \t\n\r' || chr(160)) AS stripped,
        [
            if(regexp_full_match(t, '[+-]?[0-9]+'), try_cast(t AS BIGINT), NULL)
            FOR t IN [
                results[2], results[3], translate(results[5], '()', ''), results[6], results[7],
                results[9], results[10], forecast[3]
            ]
        ] AS wholes,
        [
            if(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), try_cast(t AS DOUBLE), NULL)
            FOR t IN [fields[2][2], translate(results[4], '()', ''), forecast[2]]
        ] AS numbers
    FROM records
    QUALIFY bool_and(
        complete
        AND len(fields[2]) = 2
        AND len(results) = if(season <= 2013, 11, 10)
        AND len(forecast) = if(season IN (2014, 2015), 4, 3)
    ) OVER (PARTITION BY page_id)
)
SELECT page_id, record_no, league_id, season,
    nullif(regexp_extract(stripped, ' [\s\pZ]*(.*)', 1), '') AS team,
    numbers[1] AS rating, wholes[1] AS wins, wholes[2] AS losses,
    numbers[2] AS sched, wholes[3] AS sched_rank,
    wholes[4] AS wins_t1, wholes[5] AS losses_t1, wholes[6] AS wins_t2, wholes[7] AS losses_t2,
    numbers[3] AS predictor, wholes[8] AS predictor_rank
FROM typed
