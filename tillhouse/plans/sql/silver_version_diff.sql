WITH earlier AS (
    WITH web_orders AS (SELECT * FROM web_orders WHERE landed_at < '2024-07-01')
    SELECT * FROM ${silver_online}
)
SELECT n.invoice_id, n.product_id, n.quantity, n.order_timestamp,
       CASE WHEN o.row_no IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
       o.unit_price AS old_unit_price, n.unit_price AS new_unit_price,
       o.customer_id AS old_customer_id, n.customer_id AS new_customer_id
FROM ${silver_online} n
LEFT JOIN earlier o
       ON o.invoice_id = n.invoice_id AND o.order_timestamp = n.order_timestamp
      AND o.product_id IS NOT DISTINCT FROM n.product_id AND o.quantity IS NOT DISTINCT FROM n.quantity
WHERE o.row_no IS NULL OR o.unit_price <> n.unit_price OR o.customer_id <> n.customer_id
