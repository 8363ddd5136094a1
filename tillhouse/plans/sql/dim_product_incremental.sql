(WITH web_orders AS (SELECT * FROM web_orders WHERE landed_at < '2024-01-01'),
      pos_bills AS (SELECT * FROM pos_bills WHERE landed_at < '2024-01-01'),
      warehouse_logs AS (SELECT * FROM warehouse_logs WHERE landed_at < '2024-01-01')
 SELECT 1 AS load_no, * FROM ${gold_dim_product})
UNION ALL
(WITH pos_bills AS (SELECT * FROM pos_bills WHERE landed_at < '2024-01-01'),
      warehouse_logs AS (SELECT * FROM warehouse_logs WHERE landed_at < '2024-01-01')
 SELECT 2, * FROM ${gold_dim_product})
UNION ALL
SELECT 3, * FROM ${gold_dim_product}
