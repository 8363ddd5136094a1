SELECT file_id, feed,
       CASE WHEN expected IS NULL THEN 'unsupported'
            WHEN line_no = 1 THEN 'header'
            WHEN raw_line IS NULL OR raw_line = '' THEN 'blank'
            WHEN fields IS NULL THEN 'malformed'
            WHEN len(fields) < expected THEN 'short'
            WHEN len(fields) > expected THEN 'long'
            ELSE 'ok' END AS status,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM ${line_fields}
LEFT JOIN (VALUES ('online', 12), ('pos', 14), ('warehouse', 13), ('shipments', 6)) layouts (feed, expected) USING (feed)
GROUP BY 1, 2, 3
