WITH days AS ${channel_calendar}
SELECT d.full_date, d.source_channel, d.orders, d.amount::DOUBLE AS revenue,
       (d.amount - p.amount)::DOUBLE AS revenue_change,
       (d.amount - p.amount)::DOUBLE / nullif(p.amount, 0)::DOUBLE AS change_ratio
FROM days d
LEFT JOIN days p ON p.source_channel = d.source_channel AND p.full_date = d.full_date - 1
