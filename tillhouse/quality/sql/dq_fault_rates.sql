WITH online AS (
    SELECT landed_at,
           starts_with(trim(invoice_no, ' '), 'C') AS online_cancelled,
           regexp_full_match(quantity, ' *-\d{1,9}(\.\d{1,18})? *') AND regexp_matches(quantity, '[1-9]')
               AS online_negative_quantity,
           coalesce(trim(unit_price, ' '), '') = '' AS online_missing_price
    FROM web_orders
), pos AS (
    SELECT landed_at,
           NOT regexp_full_match(coalesce(qty, ''), ' *[+-]?\d{1,9}(\.\d{1,18})? *') AS pos_junk_qty,
           regexp_full_match(rate, ' *-\d{1,9}(\.\d{1,18})? *') AND regexp_matches(rate, '[1-9]') AS pos_negative_rate,
           regexp_full_match(bill_date, ' *\d\d-\d\d-\d{4} *')
               AND year(try_strptime(trim(bill_date, ' '), '%d-%m-%Y')) >= 1 AS pos_date_only,
           coalesce(trim(loyalty_id, ' '), '') = '' AS pos_missing_loyalty,
           starts_with(trim(cashier_id, ' '), 'ERR') AS pos_bad_cashier
    FROM pos_bills
), warehouse AS (
    SELECT landed_at,
           coalesce(trim(sku_id, ' '), '') = '' AS warehouse_missing_sku,
           upper(trim(movement_type, ' ')) = 'INWARD' AND regexp_matches(quantity_change, '[1-9]')
               AND regexp_full_match(quantity_change, ' *-\d{1,9}(\.\d{1,18})? *') AS warehouse_negative_inward
    FROM warehouse_logs
)
SELECT fault, date_trunc('month', landed_at)::DATE AS landed_month, count(*) AS total_rows,
       count(*) FILTER (found) AS fault_rows, count(*) FILTER (found) / count(*) AS fault_share
FROM (
    FROM online UNPIVOT INCLUDE NULLS (found FOR fault IN (COLUMNS(* EXCLUDE (landed_at))))
    UNION ALL FROM pos UNPIVOT INCLUDE NULLS (found FOR fault IN (COLUMNS(* EXCLUDE (landed_at))))
    UNION ALL FROM warehouse UNPIVOT INCLUDE NULLS (found FOR fault IN (COLUMNS(* EXCLUDE (landed_at))))
)
GROUP BY 1, 2
