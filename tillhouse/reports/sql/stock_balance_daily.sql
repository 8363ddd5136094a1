SELECT *, (sum(net_change) OVER (PARTITION BY warehouse_id, product_id ORDER BY stock_date))::BIGINT AS closing_stock
FROM (
    SELECT warehouse_id, product_id, log_timestamp::DATE AS stock_date, count(*) AS movements,
           coalesce(sum(CASE movement_type WHEN 'OUTWARD' THEN -qty_change ELSE qty_change END), 0)::BIGINT AS net_change
    FROM ${silver_warehouse}
    GROUP BY ALL
)
