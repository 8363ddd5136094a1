SELECT feed, year, month, day, count(*) AS row_count, count(DISTINCT row_no) AS distinct_rows,
       max(landed_at) AS last_landed_at
FROM (
    SELECT 'online' AS feed, year, month, day, row_no, landed_at FROM ${raw_online}
    UNION ALL SELECT 'pos', year, month, day, row_no, landed_at FROM ${raw_pos}
    UNION ALL SELECT 'warehouse', year, month, day, row_no, landed_at FROM ${raw_warehouse}
    UNION ALL SELECT 'shipments', year, month, day, row_no, landed_at FROM ${raw_shipments}
)
GROUP BY ALL
