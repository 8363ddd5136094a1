SELECT order_timestamp::DATE AS full_date, source_channel, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(total_amount)::DOUBLE AS revenue
FROM ${product_lines}
GROUP BY ALL
