SELECT DISTINCT ON (product_id)
       (('0x' || md5(product_id)[:16])::UBIGINT % 9223372036854775808)::BIGINT AS product_key,
       product_id, product_description, source_system
FROM (
    SELECT product_id, product_name AS product_description, 'WMS' AS source_system, 1 AS trust
    FROM ${silver_warehouse}
    UNION ALL SELECT product_id, product_description, 'POS', 2 FROM ${clean_pos}
    UNION ALL SELECT product_id, product_description, 'ERP', 3 FROM ${clean_online}
)
WHERE product_id IS NOT NULL
ORDER BY trust, product_description NULLS LAST
