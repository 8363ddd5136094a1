SELECT coalesce(sign(sum(cents)) * ((2 * abs(sum(cents)) + count(cents)) // nullif(2 * count(cents), 0)) / 100, 0) AS clv
FROM (SELECT (sum(total_amount) * 100)::HUGEINT AS cents FROM ${sales_fact} GROUP BY customer_id, customer_valid_from)
