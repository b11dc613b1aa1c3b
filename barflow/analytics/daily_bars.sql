WITH stored_rows AS (SELECT * FROM minute_bars)
SELECT * FROM ({{day_summaries}})
