SELECT year, month, source_channel, s.city, count(*) AS line_count, count(DISTINCT customer_key) AS customer_versions,
       count(*) FILTER (is_current) AS current_lines, sum(total_amount)::DOUBLE AS revenue
FROM ${sales_fact} s
JOIN ${gold_dim_customer} USING (customer_key)
GROUP BY ALL
