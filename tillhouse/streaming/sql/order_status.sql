SELECT invoice_id, ordered_at, ship_timestamp AS shipped_at, city,
       CASE WHEN ship_timestamp IS NULL THEN 'pending'
            WHEN ship_timestamp < ordered_at THEN 'before_order'
            WHEN epoch(ship_timestamp) - epoch(ordered_at) <= 48 * 3600 THEN 'on_time'
            ELSE 'late' END AS status
FROM (SELECT invoice_id, min(order_timestamp) AS ordered_at FROM ${clean_online} WHERE NOT is_cancelled GROUP BY ALL)
LEFT JOIN ${silver_shipments} USING (invoice_id)
