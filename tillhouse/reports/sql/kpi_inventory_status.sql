SELECT (row_number() OVER (ORDER BY sum(qty_change) DESC, product_description NULLS LAST))::INT AS rank_no,
       product_description, sum(qty_change)::BIGINT AS current_stock
FROM ${silver_warehouse}
JOIN ${gold_dim_product} USING (product_id)
GROUP BY product_description
HAVING sum(qty_change) > 0
QUALIFY rank_no <= 10
