SELECT load_no, year, month, source_channel, city, count(*) AS line_count,
       count(DISTINCT (customer_id, customer_valid_from)) AS customer_versions, sum(total_amount)::DOUBLE AS revenue
FROM (
    (WITH web_orders AS (SELECT * FROM web_orders WHERE landed_at < '2024-07-01'),
          pos_bills AS (SELECT * FROM pos_bills WHERE landed_at < '2024-07-01'),
          shipments AS (SELECT * FROM shipments WHERE landed_at < '2024-07-01')
     SELECT 1 AS load_no, * FROM ${sales_fact})
    UNION ALL
    (WITH shipments AS (SELECT * FROM shipments WHERE landed_at < '2024-07-01')
     SELECT 2, * FROM ${sales_fact})
    UNION ALL
    SELECT 3, * FROM ${sales_fact}
)
GROUP BY ALL
