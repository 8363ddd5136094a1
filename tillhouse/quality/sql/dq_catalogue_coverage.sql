WITH lines AS ${product_lines}
SELECT product_id IN (SELECT product_id FROM ${silver_warehouse}) AS in_wms,
       product_id IN (SELECT product_id FROM lines WHERE source_channel = 'Store') AS in_pos,
       product_id IN (SELECT product_id FROM lines WHERE source_channel = 'Online') AS in_erp,
       count(DISTINCT product_id) AS products, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM ${gold_dim_product}
LEFT JOIN lines USING (product_id)
GROUP BY 1, 2, 3
