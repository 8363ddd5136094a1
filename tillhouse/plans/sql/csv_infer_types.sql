WITH cells AS (
    SELECT file_id, feed, generate_subscripts(fields, 1)::INT AS field_no, nullif(trim(unnest(fields), ' '), '') AS v
    FROM ${line_fields}
    WHERE line_no <> 1
), types AS (
    SELECT file_id, feed, field_no,
           CASE WHEN count(v) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(v, '[+-]?\d{1,18}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, '[+-]?\d+(\.\d+)?')) THEN 'double'
                WHEN count(v) = count(*) FILTER (
                    v >= '0001' AND strftime(try_strptime(v, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = v)
                THEN 'timestamp'
                ELSE 'string' END AS inferred_type
    FROM cells
    GROUP BY 1, 2, 3
)
SELECT feed, field_no, inferred_type, count(*) AS file_count FROM types GROUP BY ALL
