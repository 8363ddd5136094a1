SELECT *, year(ship_timestamp)::INT AS year, month(ship_timestamp)::INT AS month, day(ship_timestamp)::INT AS day
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(ship_timestamp, ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             THEN try_strptime(trim(ship_timestamp, ' '), '%Y-%m-%d %H:%M:%S') END AS ship_timestamp)
    FROM (SELECT row_no, landed_at, nullif(COLUMNS(* EXCLUDE (row_no, landed_at)), '') FROM shipments)
)
WHERE year(ship_timestamp) >= 1
