WITH lines AS ${clean_online}
SELECT DISTINCT ON (c.row_no)
       c.row_no, c.invoice_id, c.product_id, c.quantity, c.order_timestamp AS cancelled_at,
       o.row_no AS original_row_no, o.quantity AS original_quantity, o.order_timestamp AS ordered_at,
       (c.order_timestamp::DATE - o.order_timestamp::DATE)::INT AS days_to_cancel
FROM lines c
LEFT JOIN (SELECT * FROM lines WHERE NOT is_cancelled) o
       ON o.invoice_id = c.invoice_id AND o.product_id = c.product_id AND o.order_timestamp <= c.order_timestamp
WHERE c.is_cancelled
ORDER BY o.order_timestamp DESC, o.row_no DESC
