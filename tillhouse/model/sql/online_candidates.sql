-- Every raw online row in the sales layout, with the reason why it is invalid, if any.
WITH numbers AS (
    SELECT * REPLACE (
        nullif(regexp_extract(quantity, '^ *([+-]?\d{1,9}(\.\d{1,18})?) *$', 1), '')::DECIMAL(27, 18) AS quantity,
        nullif(regexp_extract(unit_price, '^ *([+-]?\d{1,9}(\.\d{1,18})?) *$', 1), '')::DECIMAL(27, 18) AS unit_price,
        nullif(regexp_extract(cost_price, '^ *([+-]?\d{1,9}(\.\d{1,18})?) *$', 1), '')::DECIMAL(27, 18) AS cost_price)
    FROM ${raw_online}
), mapped AS (
    SELECT row_no,
           regexp_replace(trim(invoice_no, ' '), '^[Cc]', '') AS invoice_id,
           upper(trim(stock_code, ' ')) AS product_id,
           CASE WHEN trim(description, ' ') <> '' THEN upper(trim(description, ' ')) ELSE 'UNKNOWN' END
               AS product_description,
           round(quantity)::INT AS quantity,
           invoice_date AS order_timestamp,
           unit_price,
           CASE WHEN trim(customer_id, ' ') <> '' THEN trim(customer_id, ' ') ELSE 'Unknown' END AS customer_id,
           trim(country, ' ') AS country,
           'Online' AS source_channel,
           round(round(quantity)::INT * unit_price, 2) AS total_amount,
           cost_price,
           starts_with(trim(invoice_no, ' '), 'C') AS is_cancelled,
           'Unknown' AS city,
           year, month, day
    FROM numbers
)
SELECT *, CASE WHEN coalesce(invoice_id, '') = '' THEN 'missing_invoice'
               WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price' END AS fault
FROM mapped
