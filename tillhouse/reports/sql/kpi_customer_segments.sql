SELECT segment, count(*) AS customer_count
FROM (
    SELECT if(count(DISTINCT invoice_id) = 1, 'New', 'Returning') AS segment
    FROM ${sales_fact}
    GROUP BY customer_id, customer_valid_from
)
GROUP BY ALL
