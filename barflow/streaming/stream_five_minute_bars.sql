SELECT ticker, date, minute[1:4] || if(minute[5] < '5', '0', '5') || ':00' AS start_minute,
    {{price_summary}}, sum(volume)::DECIMAL(25, 1) AS volume, count(*) AS bars
FROM ({{current_feed_bars}})
GROUP BY ticker, date, start_minute
