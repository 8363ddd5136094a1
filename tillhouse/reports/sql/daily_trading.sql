SELECT full_date, is_weekend, source_channel, count(*) AS line_count, count(DISTINCT invoice_id) AS orders,
       count(DISTINCT product_description) AS descriptions, count(DISTINCT country) AS countries,
       sum(total_amount)::DOUBLE AS revenue
FROM ${sales_fact}
JOIN ${gold_dim_date} USING (date_key)
JOIN ${gold_dim_product} USING (product_key)
JOIN ${gold_dim_customer} USING (customer_key)
GROUP BY ALL
