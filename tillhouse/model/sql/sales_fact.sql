-- The sales fact with its money still decimal.
SELECT md5(l.invoice_id || l.product_id || l.quantity || strftime(l.order_timestamp, '%Y-%m-%d %H:%M:%S')) AS sales_key,
       l.invoice_id, c.customer_key, l.customer_id, c.valid_from AS customer_valid_from, p.product_key, l.product_id,
       strftime(l.order_timestamp, '%Y%m%d')::INT AS date_key, l.order_timestamp, l.quantity, l.unit_price,
       l.cost_price, l.total_amount, l.source_channel, l.is_cancelled, l.city, l.year, l.month, l.day
FROM ${placed_lines} l
JOIN ${gold_dim_product} p USING (product_id)
JOIN ${gold_dim_customer} c USING (customer_id)
WHERE l.customer_id = 'Unknown'
   OR c.valid_from <= l.order_timestamp AND l.order_timestamp < coalesce(c.valid_to, 'infinity')
