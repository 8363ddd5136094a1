SELECT feed, column_name, raw_value, count(*) AS row_count, min(row_no) AS first_row_no
FROM (
    SELECT 'online' AS feed, 'quantity' AS column_name, quantity AS raw_value, row_no FROM ${raw_online}
    UNION ALL SELECT 'online', 'cost_price', cost_price, row_no FROM ${raw_online}
    UNION ALL SELECT 'pos', 'buy_price', buy_price, row_no FROM ${raw_pos}
    UNION ALL SELECT 'warehouse', 'quantity_change', quantity_change, row_no FROM ${raw_warehouse}
)
WHERE NOT regexp_full_match(raw_value, ' *[+-]?\d{1,9}(\.\d{1,18})? *')
GROUP BY ALL
