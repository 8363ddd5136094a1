-- Every ordered pair of products, with the baskets that hold both and those that hold each.
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS own FROM ${basket_members})
SELECT a.product_id AS a, b.product_id AS b, a.own AS a_baskets, b.own AS b_baskets, count(*) AS baskets
FROM members a
JOIN members b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id
GROUP BY ALL
