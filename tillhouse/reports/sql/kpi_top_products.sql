SELECT (row_number() OVER (ORDER BY sum(total_amount) DESC NULLS LAST, product_description NULLS LAST))::INT AS rank_no,
       product_description, sum(quantity)::BIGINT AS total_quantity, sum(total_amount)::DOUBLE AS total_revenue
FROM ${sales_fact}
JOIN ${gold_dim_product} USING (product_id)
GROUP BY product_description
QUALIFY rank_no <= 5
