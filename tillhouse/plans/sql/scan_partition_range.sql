SELECT year, month, day, source_channel, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DOUBLE AS revenue
FROM ${product_lines}
WHERE order_timestamp::DATE BETWEEN '2024-12-20' AND '2025-01-10'
GROUP BY ALL
