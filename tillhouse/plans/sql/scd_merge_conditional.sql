WITH actions AS ${scd_merge_source}
SELECT customer_key, CASE WHEN merge_action = 'UPDATE' THEN customer_key END AS legacy_key,
       customer_id, city, country, source, valid_from, valid_to, is_current
FROM actions
UNION ALL
SELECT customer_key, customer_key, customer_id, city, country, source_name, valid_from, valid_to, is_current
FROM legacy_customers
WHERE customer_key NOT IN (SELECT customer_key FROM actions)
