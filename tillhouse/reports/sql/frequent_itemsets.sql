WITH members AS ${basket_members},
threshold AS (SELECT greatest(5, ceil(count(DISTINCT invoice_id) / 2000)) FROM members),
singles AS (
    SELECT invoice_id, [product_id] AS items FROM members
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (FROM threshold)
), pairs AS (
    SELECT invoice_id, list_append(s.items, product_id) AS items
    FROM singles s JOIN members USING (invoice_id) WHERE product_id > s.items[-1]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= (FROM threshold)
), triples AS (
    SELECT invoice_id, list_append(s.items, product_id) AS items
    FROM pairs s JOIN members USING (invoice_id) WHERE product_id > s.items[-1]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= (FROM threshold)
), quadruples AS (
    SELECT invoice_id, list_append(s.items, product_id) AS items
    FROM triples s JOIN members USING (invoice_id) WHERE product_id > s.items[-1]
    QUALIFY count(*) OVER (PARTITION BY s.items, product_id) >= (FROM threshold)
)
SELECT items AS product_ids, len(items)::INT AS set_size, count(*) AS baskets
FROM (FROM singles UNION ALL FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY items
