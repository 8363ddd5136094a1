SELECT log_id, product_key, product_id, strftime(log_timestamp, '%Y%m%d')::INT AS date_key, movement_type,
       qty_change, warehouse_id, supplier, weight_kg, year, month, day
FROM ${silver_warehouse}
JOIN ${gold_dim_product} USING (product_id)
