-- Whole-number arithmetic, so that each quotient is rounded exactly once.
WITH delivery AS (
    SELECT sum(delivery_days) AS days, nullif(count(delivery_days), 0) AS n FROM ${gold_fact_shipments}
), sales AS (
    SELECT (sum(total_amount) * 100)::HUGEINT AS cents FROM ${product_lines}
), stock AS (
    SELECT greatest(sum(abs(qty_change)), 1) AS moved FROM ${silver_warehouse}
)
SELECT coalesce(sign(days) * ((200 * abs(days) + n) // (2 * n)) / 100, 0) AS avg_delivery_days,
       coalesce(sign(cents) * ((2 * abs(cents) + moved) // (2 * moved)) / 100, 0) AS turnover_ratio
FROM delivery POSITIONAL JOIN sales POSITIONAL JOIN stock
