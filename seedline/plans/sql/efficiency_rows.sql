-- uses: efficiency_captures
-- The typed rows of every sound efficiency capture, with names as printed.
WITH records AS (
    SELECT page_id, record_no, league_id, season,
        links[2 * record_no - 1] AS team,
        links[2 * record_no] AS conference,
        cells[11 * record_no - 10:11 * record_no] AS texts,
        [
            if(regexp_full_match(t, '[+-]?[0-9]+'), try_cast(t AS BIGINT), NULL)
            FOR t IN [texts[1], split_part(texts[2], '-', 1), regexp_extract(texts[2], '-(.*)', 1)]
        ] AS wholes,
        [
            if(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'), try_cast(t AS DOUBLE), NULL)
            FOR t IN texts
        ] AS numbers
    FROM (SELECT *, unnest(range(1, n_rows + 1)) AS record_no FROM efficiency_captures WHERE sound)
)
SELECT page_id, record_no, league_id, season, team, conference,
    wholes[1] AS eff_rank, wholes[2] AS wins, wholes[3] AS losses,
    numbers[3] AS adj_em, numbers[4] AS adj_o, numbers[5] AS adj_d, numbers[6] AS adj_t,
    numbers[7] AS luck, numbers[8] AS sos_em, numbers[9] AS sos_o, numbers[10] AS sos_d,
    numbers[11] AS ncsos_em
FROM records
