SELECT 'before' AS state, * FROM ${sales_by_place}
UNION ALL
(WITH web_orders AS (
    SELECT * REPLACE (regexp_replace(upper(country), '^ *UNKNOWN *$', 'Unknown') AS country) FROM web_orders
), pos_bills AS (
    SELECT * REPLACE (
        regexp_replace(upper(store_city), '^ *UNKNOWN *$', 'Unknown') AS store_city,
        regexp_replace(upper(nation), '^ *UNKNOWN *$', 'Unknown') AS nation)
    FROM pos_bills
), shipments AS (
    SELECT * REPLACE (
        regexp_replace(upper(city), '^ *UNKNOWN *$', 'Unknown') AS city,
        regexp_replace(upper(country), '^ *UNKNOWN *$', 'Unknown') AS country)
    FROM shipments
)
SELECT 'after', * FROM ${sales_by_place})
