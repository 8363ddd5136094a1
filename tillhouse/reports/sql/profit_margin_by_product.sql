SELECT product_id, source_channel, units, revenue::DOUBLE AS revenue, cost::DOUBLE AS cost,
       (revenue - cost)::DOUBLE AS profit, (revenue - cost)::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin
FROM (
    SELECT product_id, source_channel, sum(quantity)::BIGINT AS units, sum(total_amount) AS revenue,
           sum(round(quantity * cost_price, 2)) AS cost
    FROM ${product_lines}
    WHERE quantity IS NOT NULL AND cost_price IS NOT NULL
    GROUP BY ALL
)
