WITH batch AS (SELECT * REPLACE (low AS open_price) FROM staged_bars)
SELECT * EXCLUDE (updated) FROM ({{updated_bars}})
UNION ALL
SELECT * FROM staged_bars ANTI JOIN minute_bars USING (ticker, date, minute)
