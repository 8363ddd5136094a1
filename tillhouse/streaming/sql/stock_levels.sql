SELECT warehouse_id, product_id, sum(movements)::BIGINT AS movements, arg_max(closing_stock, stock_date) AS stock,
       max(stock_date)::TIMESTAMP AS last_movement
FROM ${stock_balance_daily}
GROUP BY ALL
