WITH sold AS (SELECT full_date FROM ${gold_dim_date})
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, day(d)::INT AS day, month(d)::INT AS month,
       year(d)::INT AS year, isodow(d)::INT AS weekday_no, isodow(d) >= 6 AS is_weekend,
       d IN (SELECT full_date FROM sold) AS has_sales
FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS d FROM sold)
