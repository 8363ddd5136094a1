SELECT DISTINCT ON (invoice_id, product_id, quantity, order_timestamp) * EXCLUDE (fault)
FROM ${online_candidates}
WHERE fault IS NULL
ORDER BY row_no DESC
