-- Every raw store row in the sales layout, with the reason why it is invalid, if any.
WITH numbers AS (
    SELECT * REPLACE (
        round(nullif(regexp_extract(qty, '^ *([+-]?\d{1,9}(\.\d{1,18})?) *$', 1), '')::DECIMAL(27, 18))::INT AS qty,
        nullif(regexp_extract(rate, '^ *([+-]?\d{1,9}(\.\d{1,18})?) *$', 1), '')::DECIMAL(27, 18) AS rate,
        nullif(regexp_extract(buy_price, '^ *([+-]?\d{1,9}(\.\d{1,18})?) *$', 1), '')::DECIMAL(27, 18) AS buy_price)
    FROM ${raw_pos}
), mapped AS (
    SELECT row_no,
           trim(bill_no, ' ') AS invoice_id,
           upper(trim(item_code, ' ')) AS product_id,
           CASE WHEN trim(product_name, ' ') <> '' THEN upper(trim(product_name, ' ')) ELSE 'UNKNOWN' END
               AS product_description,
           qty AS quantity,
           bill_date AS order_timestamp,
           rate AS unit_price,
           CASE WHEN trim(loyalty_id, ' ') <> '' THEN trim(loyalty_id, ' ') ELSE 'Unknown' END AS customer_id,
           trim(nation, ' ') AS country,
           'Store' AS source_channel,
           round(qty * rate, 2) AS total_amount,
           buy_price AS cost_price,
           qty < 0 AS is_cancelled,
           trim(store_city, ' ') AS city,
           year, month, day
    FROM numbers
)
SELECT *, CASE WHEN coalesce(invoice_id, '') = '' THEN 'missing_invoice'
               WHEN quantity IS NULL THEN 'bad_quantity'
               WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price' END AS fault
FROM mapped
