WITH changes AS (
    SELECT *
    FROM ${customer_observations}
    QUALIFY lag([city, country]) OVER (PARTITION BY customer_id ORDER BY valid_from) IS DISTINCT FROM [city, country]
), versions AS (
    SELECT *, (SELECT min(n.valid_from) FROM changes n
               WHERE n.customer_id = c.customer_id AND n.valid_from > c.valid_from) AS valid_to
    FROM changes c
)
SELECT (('0x' || md5(customer_id || '|' || valid_from)[:16])::UBIGINT % 9223372036854775808)::BIGINT AS customer_key,
       customer_id, city, country, source, valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
UNION ALL
VALUES (0, 'Unknown', 'Unknown', 'Unknown', 'SYSTEM', TIMESTAMP '1900-01-01', NULL, true)
