SELECT c.full_date, c.weekday_no, c.is_weekend, c.source_channel, count(DISTINCT l.invoice_id) AS orders,
       coalesce(sum(l.total_amount), 0) AS amount
FROM (SELECT *, unnest(['Online', 'Store']) AS source_channel FROM ${dim_date_continuous}) c
LEFT JOIN ${product_lines} l ON l.order_timestamp::DATE = c.full_date AND l.source_channel = c.source_channel
GROUP BY ALL
