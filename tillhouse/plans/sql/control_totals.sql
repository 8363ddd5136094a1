SELECT 'gold_dim_product' AS table_name, count(*) AS row_count,
       (count(*) FILTER (source_system = 'WMS'))::DOUBLE AS control_total
FROM ${gold_dim_product}
UNION ALL SELECT 'gold_dim_customer', count(*), count(*) FILTER (is_current) FROM ${gold_dim_customer}
UNION ALL SELECT 'gold_dim_date', count(*), count(*) FILTER (is_weekend) FROM ${gold_dim_date}
UNION ALL SELECT 'gold_fact_sales', count(*), coalesce(sum(total_amount), 0) FROM ${sales_fact}
UNION ALL SELECT 'gold_fact_inventory', count(*), coalesce(sum(qty_change), 0) FROM ${gold_fact_inventory}
UNION ALL SELECT 'gold_fact_shipments', count(*), coalesce(sum(delivery_days), 0) FROM ${gold_fact_shipments}
UNION ALL SELECT 'gold_kpi_summary', 1, total_customers FROM ${gold_kpi_summary}
