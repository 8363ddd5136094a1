SELECT invoice_id, count(*) AS line_count, list_sort(list(DISTINCT product_id)) AS product_ids,
       sum(total_amount)::DOUBLE AS revenue
FROM ${product_lines}
GROUP BY invoice_id
ORDER BY md5(invoice_id), invoice_id
LIMIT 2000
