WITH changes AS (
    SELECT *, row_number() OVER by_time = 1 AS is_first
    FROM ${customer_observations}
    WHERE valid_from > ${high_water_mark}
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY lag([city, country]) OVER by_time IS DISTINCT FROM [city, country]
), standing AS (
    SELECT DISTINCT ON (customer_id) * FROM legacy_customers WHERE is_current
    ORDER BY valid_from DESC, customer_key DESC
)
SELECT c.customer_id, c.valid_from, c.city, c.country, c.source,
       CASE WHEN NOT c.is_first THEN 'UPDATE_INSERT'
            WHEN s.customer_key IS NULL THEN 'INSERT_NEW'
            WHEN [c.city, c.country] IS NOT DISTINCT FROM [s.city, s.country] THEN 'IGNORE'
            ELSE 'UPDATE_INSERT' END AS op_type,
       CASE WHEN c.is_first THEN s.customer_key END AS old_customer_key
FROM changes c
LEFT JOIN standing s USING (customer_id)
