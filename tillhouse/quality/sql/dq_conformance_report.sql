WITH checks (feed, column_name, kind) AS (
    VALUES ('online', 'invoice_no', 'text'), ('online', 'stock_code', 'text'), ('online', 'quantity', 'number'),
           ('online', 'unit_price', 'number'), ('online', 'cost_price', 'number'), ('online', 'invoice_date', 'time'),
           ('pos', 'bill_no', 'text'), ('pos', 'item_code', 'text'), ('pos', 'qty', 'number'),
           ('pos', 'rate', 'number'), ('pos', 'buy_price', 'number'), ('pos', 'bill_date', 'till time'),
           ('warehouse', 'log_id', 'text'), ('warehouse', 'sku_id', 'text'),
           ('warehouse', 'quantity_change', 'number'), ('warehouse', 'event_date', 'date'),
           ('shipments', 'invoice_id', 'text'), ('shipments', 'ship_timestamp', 'time'),
           ('shipments', 'delivery_timestamp', 'time')
), cells AS (
    SELECT 'online' AS feed, * FROM web_orders
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, landed_at))))
    UNION ALL SELECT 'pos', * FROM pos_bills
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, landed_at))))
    UNION ALL SELECT 'warehouse', * FROM warehouse_logs
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, landed_at))))
    UNION ALL SELECT 'shipments', * FROM shipments
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, landed_at))))
), judged AS (
    -- A time is readable if writing it back in the same format gives the same text.
    SELECT feed, column_name, row_no, nullif(trim(cell, ' '), '') AS v,
           strftime(try_strptime(v, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = v AS is_time,
           CASE WHEN kind = 'text' THEN true
                WHEN kind = 'number' THEN regexp_full_match(v, '[+-]?\d{1,9}(\.\d{1,18})?')
                WHEN contains(v, '0000') THEN false
                WHEN kind = 'time' THEN is_time
                WHEN kind = 'till time' THEN is_time OR strftime(try_strptime(v, '%d-%m-%Y'), '%d-%m-%Y') = v
                ELSE strftime(try_strptime(v, '%Y/%m/%d'), '%Y/%m/%d') = v
                     OR lower(strftime(try_strptime(v, '%b %d, %Y'), '%b %d, %Y')) = lower(v) END AS readable
    FROM checks
    LEFT JOIN cells USING (feed, column_name)
)
SELECT feed, column_name, count(row_no) AS total_rows, count(row_no) - count(v) AS missing_rows,
       count(v) FILTER (readable IS NOT TRUE) AS unreadable_rows
FROM judged
GROUP BY ALL
