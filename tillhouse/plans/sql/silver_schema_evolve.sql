WITH pos_bills AS (
    SELECT line_id AS row_no, NULL::TIMESTAMP AS landed_at, bills.* EXCLUDE (line_id), coupon_code
    FROM ${csv_scan_allow_list} bills
    JOIN ${schema_evolve} USING (line_id)
)
SELECT clean.*, stock_at_hand, pay_mode, cashier_id, shop_tax_rate, coupon_code
FROM ${silver_pos} clean
JOIN pos_bills USING (row_no)
