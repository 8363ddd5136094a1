(WITH web_orders AS (SELECT * FROM web_orders WHERE landed_at < '2024-07-01'),
      pos_bills AS (SELECT * FROM pos_bills WHERE landed_at < '2024-07-01'),
      warehouse_logs AS (SELECT * FROM warehouse_logs WHERE landed_at < '2024-07-01'),
      shipments AS (SELECT * FROM shipments WHERE landed_at < '2024-07-01')
 SELECT 1 AS run_no, * FROM ${control_totals})
UNION ALL
SELECT unnest([2, 3]), * FROM ${control_totals}
