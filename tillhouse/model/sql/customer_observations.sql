SELECT DISTINCT ON (customer_id, order_timestamp)
       customer_id, order_timestamp AS valid_from, city, country,
       CASE source_channel WHEN 'Store' THEN 'POS' ELSE 'Online' END AS source
FROM ${clean_sales}
WHERE customer_id <> 'Unknown'
ORDER BY source_channel = 'Store' DESC, row_no DESC
