SELECT DISTINCT feed, delay_days, count(*) OVER (PARTITION BY feed, delay_days) AS row_count,
       cume_dist() OVER (PARTITION BY feed ORDER BY delay_days) AS landed_share
FROM (
    SELECT feed, (landed_at::DATE - make_date(year, month, day))::INT AS delay_days
    FROM (
        SELECT 'online' AS feed, landed_at, year, month, day FROM ${raw_online}
        UNION ALL SELECT 'pos', landed_at, year, month, day FROM ${raw_pos}
        UNION ALL SELECT 'warehouse', landed_at, year, month, day FROM ${raw_warehouse}
        UNION ALL SELECT 'shipments', landed_at, year, month, day FROM ${raw_shipments}
    )
)
