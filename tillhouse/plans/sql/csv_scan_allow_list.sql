SELECT line_id, f[1] AS bill_no, f[2] AS item_code, f[3] AS product_name, f[4] AS qty, f[5] AS bill_date,
       f[6] AS rate, f[7] AS loyalty_id, f[8] AS nation, f[9] AS store_city, f[10] AS buy_price,
       f[11] AS stock_at_hand, f[12] AS pay_mode, f[13] AS cashier_id, f[14] AS shop_tax_rate
FROM (SELECT *, [nullif(field, '') FOR field IN fields] AS f FROM ${line_fields})
WHERE feed = 'pos' AND line_no <> 1 AND fields IS NOT NULL
