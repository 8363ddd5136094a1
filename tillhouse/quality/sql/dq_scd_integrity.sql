WITH ordered AS (
    SELECT *, lead(valid_from) OVER history AS next_from, lag([city, country]) OVER history AS address_before,
           count(*) FILTER (is_current) OVER (PARTITION BY customer_id) AS current_versions
    FROM legacy_customers
    WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
)
SELECT customer_key, customer_id, rule_name
FROM (
    SELECT *, 'gap' AS rule_name FROM ordered WHERE valid_to < next_from
    UNION ALL SELECT *, 'overlap' FROM ordered WHERE coalesce(valid_to, 'infinity') > next_from
    UNION ALL SELECT *, 'empty_interval' FROM ordered WHERE valid_to <= valid_from
    UNION ALL SELECT *, 'flag_mismatch' FROM ordered WHERE is_current = (valid_to IS NOT NULL)
    UNION ALL SELECT *, 'many_current' FROM ordered WHERE is_current AND current_versions > 1
    UNION ALL SELECT *, 'no_current' FROM ordered WHERE next_from IS NULL AND current_versions = 0
    UNION ALL SELECT *, 'no_change' FROM ordered WHERE address_before IS NOT DISTINCT FROM [city, country]
)
