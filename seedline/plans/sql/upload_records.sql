-- uses: csv_upload_scan
-- The well-formed records of all uploads, as maps from header to text and to whole number.
SELECT upload_id, record_no, league_id, bracket_id, u.kind, header, is_newest,
    map(header, fields) AS texts,
    map(header, [
        if(regexp_full_match(t, '[+-]?[0-9]+'), try_cast(t AS BIGINT), NULL) FOR t IN fields
    ]) AS wholes
FROM csv_upload_scan
JOIN (
    SELECT *, upload_id = max(upload_id) OVER (PARTITION BY bracket_id, kind) AS is_newest
    FROM csv_uploads
) AS u USING (upload_id)
WHERE NOT malformed
