WITH balances AS ${stock_balance_daily},
out_of_stock AS (
    SELECT *, (SELECT min(n.stock_date) FROM balances n
               WHERE n.warehouse_id IS NOT DISTINCT FROM b.warehouse_id AND n.product_id = b.product_id
                 AND n.stock_date > b.stock_date AND n.closing_stock > 0) AS back_on
    FROM balances b
    WHERE closing_stock <= 0
)
SELECT warehouse_id, product_id, min(stock_date) AS out_from, back_on, (back_on - min(stock_date))::INT AS days_out,
       min(closing_stock) AS lowest_stock
FROM out_of_stock
GROUP BY warehouse_id, product_id, back_on
