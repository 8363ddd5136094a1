SELECT (row_number() OVER (ORDER BY sum(net_change) DESC, product_description NULLS LAST))::INT AS rank_no,
       product_description, sum(net_change)::BIGINT AS current_stock
FROM ${stock_balance_daily}
JOIN ${gold_dim_product} USING (product_id)
GROUP BY product_description
HAVING sum(net_change) > 0
QUALIFY rank_no <= 10
