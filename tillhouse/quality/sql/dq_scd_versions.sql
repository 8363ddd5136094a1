SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from) AS version_no,
       count(*) OVER (PARTITION BY customer_id) AS versions, city, country, valid_from, valid_to, is_current
FROM ${gold_dim_customer}
QUALIFY versions > 1
