SELECT l.* REPLACE (CASE WHEN l.city <> 'Unknown' THEN l.city ELSE coalesce(s.city, 'Unknown') END AS city)
FROM ${product_lines} l
LEFT JOIN ${silver_shipments} s USING (invoice_id)
