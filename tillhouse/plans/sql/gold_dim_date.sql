SELECT DISTINCT strftime(order_timestamp, '%Y%m%d')::INT AS date_key, order_timestamp::DATE AS full_date,
       day, month, year, dayname(order_timestamp) = 'Sunday' AS is_weekend
FROM ${clean_sales}
