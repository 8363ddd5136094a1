WITH delivered AS (
    SELECT 'online' AS feed, row_no FROM web_orders
    UNION ALL SELECT 'pos', row_no FROM pos_bills
    UNION ALL SELECT 'warehouse', row_no FROM warehouse_logs
    UNION ALL SELECT 'shipments', row_no FROM shipments
), sales AS (
    SELECT 'online' AS feed, * FROM ${online_candidates}
    UNION ALL SELECT 'pos', * FROM ${pos_candidates}
), verdicts AS (
    SELECT feed, row_no, fault,
           max(row_no) OVER (PARTITION BY feed, fault, invoice_id, product_id, quantity, order_timestamp) AS winner
    FROM sales
    UNION
    SELECT 'warehouse', r.row_no, CASE WHEN r.sku_id IS NULL THEN 'missing_product' END, w.row_no
    FROM ${raw_warehouse} r
    LEFT JOIN ${silver_warehouse} w ON w.log_id IS NOT DISTINCT FROM r.log_id
    UNION
    SELECT 'shipments', r.row_no, NULL, w.row_no
    FROM ${raw_shipments} r
    JOIN ${silver_shipments} w ON w.invoice_id IS NOT DISTINCT FROM regexp_replace(trim(r.invoice_id, ' '), '^[Cc]', '')
)
SELECT d.feed, d.row_no, count(*) AS copies,
       CASE WHEN v.row_no IS NULL THEN 'bad_time' ELSE coalesce(fault, 'superseded') END AS reason,
       CASE WHEN fault IS NULL THEN winner END AS kept_row_no
FROM delivered d
LEFT JOIN verdicts v ON v.feed = d.feed AND v.row_no = d.row_no
WHERE v.row_no IS NULL OR fault IS NOT NULL OR winner <> d.row_no
GROUP BY ALL
