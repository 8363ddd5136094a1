WITH buyers AS (
    SELECT DISTINCT ON (invoice_id) invoice_id, customer_key, customer_id, customer_valid_from
    FROM ${sales_fact}
    ORDER BY customer_key DESC
)
SELECT s.invoice_id, coalesce(b.customer_key, 0) AS customer_key, coalesce(b.customer_id, 'Unknown') AS customer_id,
       coalesce(b.customer_valid_from, '1900-01-01') AS customer_valid_from,
       b.invoice_id IS NOT NULL AS has_sale, strftime(delivery_timestamp, '%Y%m%d')::INT AS date_key,
       ship_timestamp, delivery_timestamp, (delivery_timestamp::DATE - ship_timestamp::DATE)::INT AS delivery_days,
       city, country, year, month, day
FROM ${silver_shipments} s
LEFT JOIN buyers b ON b.invoice_id = s.invoice_id
