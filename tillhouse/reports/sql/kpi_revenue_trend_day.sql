SELECT (row_number() OVER (ORDER BY full_date))::INT AS period_no, *
FROM (
    SELECT order_timestamp::DATE AS full_date, sum(total_amount)::DOUBLE AS revenue FROM ${product_lines}
    GROUP BY ALL ORDER BY ALL DESC LIMIT 12
)
