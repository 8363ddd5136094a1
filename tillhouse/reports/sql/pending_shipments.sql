SELECT invoice_id, min(order_timestamp) AS order_timestamp, count(*) AS line_count,
       sum(total_amount)::DOUBLE AS order_value
FROM ${clean_online}
ANTI JOIN ${silver_shipments} USING (invoice_id)
WHERE NOT is_cancelled
GROUP BY invoice_id
