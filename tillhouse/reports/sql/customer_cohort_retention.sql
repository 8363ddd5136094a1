WITH orders AS (
    SELECT customer_id, date_trunc('month', min(order_timestamp))::DATE AS order_month, sum(total_amount) AS spent,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM ${product_lines}
    WHERE customer_id <> 'Unknown'
    GROUP BY customer_id, invoice_id
), calendar AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(order_month) FROM orders))))::INT
               AS months_since
    FROM orders
    GROUP BY cohort_month
), months AS (
    SELECT c.cohort_month, months_since, cohort_customers, count(DISTINCT customer_id) AS active_customers,
           coalesce(sum(spent), 0) AS amount
    FROM calendar c
    LEFT JOIN orders o
        ON o.cohort_month = c.cohort_month AND date_diff('month', o.cohort_month, order_month) = months_since
    GROUP BY ALL
)
SELECT * EXCLUDE (amount), active_customers / cohort_customers AS retention, amount::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_customers
           AS value_per_customer
FROM months
