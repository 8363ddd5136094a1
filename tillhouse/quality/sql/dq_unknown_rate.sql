SELECT count(*) AS total_sales, count(*) FILTER (customer_id = 'Unknown') AS unknown_sales,
       ((20000 * unknown_sales + total_sales) // nullif(2 * total_sales, 0)) / 100 AS unknown_percent
FROM ${product_lines}
