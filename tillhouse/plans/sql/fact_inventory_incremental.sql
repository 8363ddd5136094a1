(WITH warehouse_logs AS (SELECT * FROM warehouse_logs WHERE landed_at < '2024-05-01')
 SELECT 1 AS load_no, * FROM ${gold_fact_inventory})
UNION ALL
(WITH warehouse_logs AS (SELECT * FROM warehouse_logs WHERE landed_at < '2024-11-01')
 SELECT 2, * FROM ${gold_fact_inventory})
UNION ALL
SELECT 3, * FROM ${gold_fact_inventory}
