SELECT DISTINCT ON (log_id)
       row_no, log_id, warehouse_code AS warehouse_id, upper(trim(sku_id, ' ')) AS product_id,
       upper(trim(item_name, ' ')) AS product_name, batch_no AS batch_id,
       upper(trim(movement_type, ' ')) AS movement_type,
       round(nullif(regexp_extract(quantity_change, '^ *([+-]?\d{1,9}(\.\d{1,18})?) *$', 1), '')::DECIMAL(27, 18))::INT
           AS qty_change,
       event_date AS log_timestamp, supplier_name AS supplier,
       nullif(regexp_extract(package_weight_kg, '^ *([+-]?\d{1,9}(\.\d{1,18})?) *$', 1), '')::DOUBLE AS weight_kg,
       year, month, day
FROM ${raw_warehouse}
WHERE sku_id IS NOT NULL
ORDER BY event_date DESC, row_no DESC
