SELECT DISTINCT ON (invoice_id) *
FROM (
    SELECT row_no, regexp_replace(trim(invoice_id, ' '), '^[Cc]', '') AS invoice_id, ship_timestamp,
           CASE WHEN regexp_full_match(delivery_timestamp, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
                 AND NOT starts_with(trim(delivery_timestamp, ' '), '0000')
                THEN try_strptime(trim(delivery_timestamp, ' '), '%Y-%m-%d %H:%M:%S') END AS delivery_timestamp,
           trim(city, ' ') AS city, trim(country, ' ') AS country, year, month, day
    FROM ${raw_shipments}
)
ORDER BY ship_timestamp DESC, row_no DESC
