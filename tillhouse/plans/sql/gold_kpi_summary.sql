SELECT sum(total_amount)::DOUBLE AS total_revenue, count(DISTINCT invoice_id) AS total_orders,
       count(DISTINCT (customer_id, customer_valid_from)) AS total_customers
FROM ${sales_fact}
