SELECT invoice_id, product_id, quantity, order_timestamp, row_no, stock_at_hand, pay_mode, cashier_id, shop_tax_rate
FROM ${clean_pos}
JOIN (SELECT DISTINCT * FROM ${raw_pos}) USING (row_no)
