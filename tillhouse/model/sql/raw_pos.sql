SELECT *, year(bill_date)::INT AS year, month(bill_date)::INT AS month, day(bill_date)::INT AS day
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(bill_date, ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
             THEN try_strptime(trim(bill_date, ' '), '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(trim(bill_date, ' '), '\d\d-\d\d-\d{4}')
             THEN try_strptime(trim(bill_date, ' '), '%d-%m-%Y') END AS bill_date)
    FROM (SELECT row_no, landed_at, nullif(COLUMNS(* EXCLUDE (row_no, landed_at)), '') FROM pos_bills)
)
WHERE year(bill_date) >= 1
