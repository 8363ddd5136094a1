SELECT weekday_no, source_channel, is_weekend, count(*) AS day_count, sum(amount)::DOUBLE AS revenue,
       sum(amount)::DOUBLE / count(*) AS revenue_per_day
FROM ${channel_calendar}
GROUP BY ALL
