WITH marks AS (
    SELECT DISTINCT ON (consumer, feed) consumer, feed, read_through
    FROM load_ledger
    WHERE feed IN ('online', 'pos', 'warehouse', 'shipments')
    ORDER BY saved_at DESC, read_through DESC NULLS LAST
), arrivals AS (
    SELECT 'online' AS feed, row_no, landed_at FROM web_orders
    UNION ALL SELECT 'pos', row_no, landed_at FROM pos_bills
    UNION ALL SELECT 'warehouse', row_no, landed_at FROM warehouse_logs
    UNION ALL SELECT 'shipments', row_no, landed_at FROM shipments
)
SELECT m.consumer, m.feed, m.read_through, count(a.row_no) > 0 AS has_updates, count(a.row_no) AS new_rows,
       min(a.row_no) AS first_new_row_no, coalesce(max(a.landed_at), m.read_through) AS next_read_through
FROM marks m
LEFT JOIN arrivals a ON a.feed = m.feed AND a.landed_at > coalesce(m.read_through, '-infinity')
GROUP BY 1, 2, 3
