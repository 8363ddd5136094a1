SELECT *, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month, day(invoice_date)::INT AS day
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(invoice_date, ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             THEN try_strptime(trim(invoice_date, ' '), '%Y-%m-%d %H:%M:%S') END AS invoice_date)
    FROM (SELECT row_no, landed_at, nullif(COLUMNS(* EXCLUDE (row_no, landed_at)), '') FROM web_orders)
)
WHERE year(invoice_date) >= 1
