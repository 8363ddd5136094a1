WITH total AS (SELECT count(DISTINCT invoice_id) FROM ${product_lines})
SELECT a AS if_product, b AS then_product, baskets, baskets / (FROM total) AS support,
       baskets / a_baskets AS confidence, (baskets / a_baskets) / (b_baskets / (FROM total)) AS lift
FROM ${shared_baskets}
WHERE baskets >= 5 AND 10 * baskets >= a_baskets
