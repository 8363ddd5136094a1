WITH sales AS ${sales_fact},
inventory AS ${gold_fact_inventory},
uses AS (
    SELECT 'sales_customer' AS check_name, 'customer' AS dimension, customer_key AS key FROM sales
    UNION ALL SELECT 'sales_product', 'product', product_key FROM sales
    UNION ALL SELECT 'sales_date', 'date', date_key FROM sales
    UNION ALL SELECT 'inventory_product', 'product', product_key FROM inventory
    UNION ALL SELECT 'inventory_date', 'date', date_key FROM inventory
), members AS (
    SELECT 'current' AS dim_state, * FROM ${dimension_keys}
    UNION ALL
    (WITH web_orders AS (SELECT * FROM web_orders WHERE landed_at < '2024-07-01'),
          pos_bills AS (SELECT * FROM pos_bills WHERE landed_at < '2024-07-01'),
          warehouse_logs AS (SELECT * FROM warehouse_logs WHERE landed_at < '2024-07-01')
     SELECT 'stale', * FROM ${dimension_keys})
), checks AS (
    SELECT dim_state,
           unnest(['sales_customer', 'sales_product', 'sales_date', 'inventory_product', 'inventory_date']) AS check_name
    FROM (VALUES ('current'), ('stale')) states (dim_state)
)
SELECT c.dim_state, c.check_name, count(u.key) AS fact_rows, count(u.key) FILTER (m.key IS NULL) AS orphan_rows,
       count(DISTINCT u.key) FILTER (m.key IS NULL) AS orphan_keys
FROM checks c
LEFT JOIN uses u ON u.check_name = c.check_name
LEFT JOIN members m ON m.dim_state = c.dim_state AND m.dimension = u.dimension AND m.key = u.key
GROUP BY 1, 2
