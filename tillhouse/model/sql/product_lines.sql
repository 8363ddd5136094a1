SELECT * FROM ${clean_sales} WHERE product_id IS NOT NULL
