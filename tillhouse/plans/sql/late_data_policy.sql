WITH arrivals AS (
    SELECT landed_at::DATE AS load_date, 'online' AS feed, invoice_date AS event_time FROM ${raw_online}
    UNION ALL SELECT landed_at::DATE, 'pos', bill_date FROM ${raw_pos}
), marked AS (
    SELECT *, coalesce((SELECT max(event_time) FROM arrivals e WHERE e.load_date < a.load_date),
                       TIMESTAMP '1900-01-01') AS high_water_mark
    FROM arrivals a
)
SELECT load_date, feed, high_water_mark,
       count(*) FILTER (event_time > high_water_mark) AS accepted_rows,
       count(*) FILTER (event_time <= high_water_mark) AS late_rows,
       min(event_time) FILTER (event_time <= high_water_mark) AS oldest_late
FROM marked
GROUP BY 1, 2, 3
