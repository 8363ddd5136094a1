(WITH web_orders AS (SELECT * FROM web_orders WHERE landed_at < '2024-12-01'),
      pos_bills AS (SELECT * FROM pos_bills WHERE landed_at < '2024-12-01'),
      shipments AS (SELECT * FROM shipments WHERE landed_at < '2024-12-01')
 SELECT 1 AS load_no, * FROM ${shipment_fact})
UNION ALL
(WITH web_orders AS (SELECT * FROM web_orders WHERE landed_at < '2024-12-01'),
      pos_bills AS (SELECT * FROM pos_bills WHERE landed_at < '2024-12-01')
 SELECT 2, * FROM ${shipment_fact})
UNION ALL
SELECT 3, * FROM ${shipment_fact}
