WITH files AS (
    SELECT upload_id, kind, [
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,"])*)', 1)
        ]
        FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
    ] AS records
    FROM csv_uploads
)
SELECT *, len(fields) <> len(header) AS malformed
FROM (
    SELECT upload_id, unnest(range(1, len(records))) AS record_no, kind,
        [replace(name, ' ', '_') FOR name IN records[1]] AS header,
        unnest(records[2:]) AS fields
    FROM files
)
