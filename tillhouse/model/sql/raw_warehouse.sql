SELECT *, year(event_date)::INT AS year, month(event_date)::INT AS month, day(event_date)::INT AS day
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(event_date, ' '), '\d{4}/\d\d/\d\d')
             THEN try_strptime(trim(event_date, ' '), '%Y/%m/%d')
             WHEN regexp_full_match(trim(event_date, ' '), '[A-Za-z]{3} \d\d, \d{4}')
             THEN try_strptime(trim(event_date, ' '), '%b %d, %Y') END AS event_date)
    FROM (SELECT row_no, landed_at, nullif(COLUMNS(* EXCLUDE (row_no, landed_at)), '') FROM warehouse_logs)
)
WHERE year(event_date) >= 1
