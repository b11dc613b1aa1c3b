SELECT width, ticker, date,
    (TIME '00:00' + to_minutes(clock // width * width))::VARCHAR AS start_minute,
    {{price_summary}}, {{activity_totals}}, count(*) AS bars
FROM (SELECT *, unnest([5, 15, 60]) AS width FROM ({{unique_bars}}))
GROUP BY width, ticker, date, start_minute
