SELECT customer_id, min(order_timestamp) AS first_order, max(order_timestamp) AS last_order,
       count(DISTINCT invoice_id) AS orders, coalesce(sum(total_amount), 0) AS revenue,
       if(count(DISTINCT source_channel) = 2, 'Both', min(source_channel)) AS channels,
       if(count(DISTINCT invoice_id) > 1, 'Returning', 'New') AS segment, c.city, c.country
FROM ${product_lines}
JOIN ${gold_dim_customer} c USING (customer_id)
WHERE customer_id <> 'Unknown' AND is_current
GROUP BY customer_id, c.city, c.country
