WITH delivered AS (
    SELECT 'online' AS feed, row_no, landed_at FROM web_orders
    UNION ALL SELECT 'pos', row_no, landed_at FROM pos_bills
    UNION ALL SELECT 'warehouse', row_no, landed_at FROM warehouse_logs
    UNION ALL SELECT 'shipments', row_no, landed_at FROM shipments
), timed AS (
    SELECT 'online' AS feed, row_no, year, month, day, fault IS NULL AS is_valid FROM ${online_candidates}
    UNION SELECT 'pos', row_no, year, month, day, fault IS NULL FROM ${pos_candidates}
    UNION SELECT 'warehouse', row_no, year, month, day, sku_id IS NOT NULL FROM ${raw_warehouse}
    UNION SELECT 'shipments', row_no, year, month, day, true FROM ${raw_shipments}
)
SELECT feed, date_trunc('hour', landed_at) AS landed_hour, count(*) AS row_count,
       count(*) FILTER (is_valid IS NOT TRUE) AS invalid_rows,
       max(landed_at::DATE - make_date(year, month, day))::INT AS max_delay_days
FROM delivered
LEFT JOIN timed USING (feed, row_no)
GROUP BY 1, 2
