SELECT (row_number() OVER (ORDER BY year, month))::INT AS period_no, *
FROM (
    SELECT year, month, sum(total_amount)::DOUBLE AS revenue FROM ${product_lines}
    GROUP BY ALL ORDER BY ALL DESC LIMIT 12
)
