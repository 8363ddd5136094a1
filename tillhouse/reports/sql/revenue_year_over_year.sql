WITH monthly AS (
    SELECT product_id, year, month, coalesce(sum(total_amount), 0) AS amount FROM ${product_lines} GROUP BY ALL
), earlier AS (
    SELECT product_id, year + 1 AS year, month, amount FROM monthly
), compared AS (
    SELECT product_id, year, month, coalesce(m.amount, 0) AS this_year, coalesce(e.amount, 0) AS last_year
    FROM monthly m FULL JOIN earlier e USING (product_id, year, month)
)
SELECT product_id, year, month, this_year::DOUBLE AS revenue, last_year::DOUBLE AS revenue_last_year,
       CASE WHEN last_year > 0 THEN (this_year - last_year)::DOUBLE / last_year::DOUBLE END AS growth
FROM compared
SEMI JOIN monthly USING (year, month)
SEMI JOIN earlier USING (year, month)
