SELECT upper(country) AS country, year, month, count(*) AS shipment_count,
       count(*) FILTER (days >= 0) AS measured, count(*) FILTER (days BETWEEN 0 AND 2) AS on_time,
       on_time / nullif(measured, 0) AS on_time_share,
       sum(days) FILTER (days >= 0) / nullif(measured, 0) AS avg_delivery_days,
       max(days) FILTER (days >= 0) AS max_delivery_days
FROM (SELECT *, (delivery_timestamp::DATE - ship_timestamp::DATE)::INT AS days FROM ${silver_shipments})
GROUP BY 1, 2, 3
