(WITH web_orders AS (SELECT * FROM web_orders WHERE landed_at < '2024-05-01'),
      pos_bills AS (SELECT * FROM pos_bills WHERE landed_at < '2024-05-01')
 SELECT 1 AS load_no, * FROM ${gold_dim_customer})
UNION ALL
(WITH web_orders AS (SELECT * FROM web_orders WHERE landed_at < '2024-11-01'),
      pos_bills AS (SELECT * FROM pos_bills WHERE landed_at < '2024-11-01')
 SELECT 2, * FROM ${gold_dim_customer})
UNION ALL
SELECT 3, * FROM ${gold_dim_customer}
