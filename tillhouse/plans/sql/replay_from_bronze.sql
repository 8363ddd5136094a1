SELECT year, month,
       CASE WHEN order_timestamp::DATE BETWEEN '2024-10-01' AND '2024-12-31' THEN upper(city) ELSE city END AS city,
       count(*) AS line_count, sum(total_amount)::DOUBLE AS revenue
FROM ${clean_pos}
GROUP BY 1, 2, 3
