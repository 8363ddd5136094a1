WITH customers AS ${gold_dim_customer},
lines AS ${sales_fact},
roles AS (
    SELECT country, true AS is_then, total_amount FROM lines JOIN customers USING (customer_key)
    UNION ALL
    SELECT country, false, total_amount FROM lines JOIN customers USING (customer_id) WHERE is_current
)
SELECT country,
       count(*) FILTER (is_then) AS lines_then,
       coalesce(sum(total_amount) FILTER (is_then), 0)::DOUBLE AS revenue_then,
       count(*) FILTER (NOT is_then) AS lines_now,
       coalesce(sum(total_amount) FILTER (NOT is_then), 0)::DOUBLE AS revenue_now
FROM roles
GROUP BY country
