SELECT *, (sum(row_count) FILTER (entity NOT LIKE 'dim%') OVER (PARTITION BY layer))::BIGINT AS layer_total
FROM (
    SELECT 'Landing' AS layer, 'online' AS entity, count(*) AS row_count FROM web_orders
    UNION ALL SELECT 'Landing', 'pos', count(*) FROM pos_bills
    UNION ALL SELECT 'Landing', 'warehouse', count(*) FROM warehouse_logs
    UNION ALL SELECT 'Landing', 'shipments', count(*) FROM shipments
    UNION ALL SELECT 'Bronze', 'online', count(*) FROM ${raw_online}
    UNION ALL SELECT 'Bronze', 'pos', count(*) FROM ${raw_pos}
    UNION ALL SELECT 'Bronze', 'warehouse', count(*) FROM ${raw_warehouse}
    UNION ALL SELECT 'Bronze', 'shipments', count(*) FROM ${raw_shipments}
    UNION ALL SELECT 'Silver', 'online', count(*) FROM ${silver_online}
    UNION ALL SELECT 'Silver', 'pos', count(*) FROM ${silver_pos}
    UNION ALL SELECT 'Silver', 'warehouse', count(*) FROM ${silver_warehouse}
    UNION ALL SELECT 'Silver', 'shipments', count(*) FROM ${silver_shipments}
    UNION ALL SELECT 'Gold', 'dim_product', count(*) FROM ${gold_dim_product}
    UNION ALL SELECT 'Gold', 'dim_customer', count(*) FROM ${gold_dim_customer}
    UNION ALL SELECT 'Gold', 'fact_sales', count(*) FROM ${gold_fact_sales}
    UNION ALL SELECT 'Gold', 'fact_inventory', count(*) FROM ${gold_fact_inventory}
)
