SELECT 'customer' AS dimension, customer_key AS key FROM ${gold_dim_customer}
UNION ALL SELECT 'product', product_key FROM ${gold_dim_product}
UNION ALL SELECT 'date', date_key FROM ${gold_dim_date}
