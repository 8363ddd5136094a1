SELECT line_id, CASE WHEN landed_at < '2024-07-01' THEN 1 ELSE 2 END AS load_no, bill_no, item_code, rate,
       CASE WHEN landed_at >= '2024-07-01' THEN nullif(fields[15], '') END AS coupon_code
FROM ${csv_scan_allow_list}
JOIN ${line_fields} USING (line_id)
