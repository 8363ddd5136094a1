WITH RECURSIVE links AS (
    SELECT a, b FROM ${shared_baskets} WHERE baskets >= 3 AND 20 * baskets >= a_baskets + b_baskets - baskets
), reach AS (
    SELECT DISTINCT product_id, product_id AS other FROM ${product_lines}
    UNION
    SELECT product_id, b FROM reach JOIN links ON a = other
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE a = product_id) AS links
FROM reach
GROUP BY product_id
