WITH lines AS ${product_lines},
stocked AS (
    SELECT product_id, sum(net_change)::BIGINT AS stock FROM ${stock_balance_daily} GROUP BY ALL HAVING stock > 0
), sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units
    FROM lines
    WHERE NOT is_cancelled AND quantity > 0
      AND order_timestamp::DATE > (SELECT max(order_timestamp)::DATE - 90 FROM lines)
    GROUP BY ALL
)
SELECT product_id, product_description, stock, coalesce(units, 0) AS units_sold, units_sold / stock AS turnover,
       90 * stock / units AS days_of_cover, stock > units_sold AS is_overstocked
FROM stocked
JOIN ${gold_dim_product} USING (product_id)
LEFT JOIN sold USING (product_id)
