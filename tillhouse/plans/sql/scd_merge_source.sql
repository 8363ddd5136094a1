WITH applied AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to
    FROM ${scd_op_types}
    WHERE op_type <> 'IGNORE'
)
SELECT 'INSERT' AS merge_action,
       (('0x' || md5(customer_id || '|' || valid_from)[:16])::UBIGINT % 9223372036854775808)::BIGINT AS customer_key,
       customer_id, valid_from, city, country, source, valid_to, valid_to IS NULL AS is_current
FROM applied
UNION ALL
SELECT 'UPDATE', customer_key, customer_id, valid_from, city, country, source_name, moved_at, false
FROM legacy_customers
JOIN (SELECT customer_id, min(valid_from) AS moved_at FROM applied GROUP BY ALL) USING (customer_id)
WHERE is_current
