WITH lines AS (
    SELECT invoice_id, product_id, p.product_description AS name,
           dense_rank() OVER (ORDER BY p.product_description NULLS LAST, product_id) AS place
    FROM ${product_lines}
    JOIN ${gold_dim_product} p USING (product_id)
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, a.name NULLS LAST, b.name NULLS LAST))::INT AS rank_no,
       a.name AS item_a, b.name AS item_b, count(*) AS frequency
FROM lines a
JOIN lines b ON a.invoice_id = b.invoice_id AND a.place < b.place
GROUP BY a.name, b.name
QUALIFY rank_no <= 5
