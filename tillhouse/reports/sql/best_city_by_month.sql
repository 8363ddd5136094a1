WITH cities AS (
    SELECT year, month, upper(city) AS city, coalesce(sum(total_amount), 0) AS amount
    FROM ${placed_lines}
    GROUP BY 1, 2, 3
), months AS (
    SELECT year, month, sum(amount) AS total FROM cities GROUP BY ALL
)
SELECT year, month, (row_number() OVER (PARTITION BY year, month ORDER BY amount DESC, city))::INT AS rank_no,
       city, amount::DOUBLE AS revenue, amount::DOUBLE / nullif(total, 0)::DOUBLE AS revenue_share
FROM cities
JOIN months USING (year, month)
WHERE city NOT IN ('UNKNOWN', '')
QUALIFY rank_no <= 3
