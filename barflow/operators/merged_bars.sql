-- The stored rows after merging `batch` into them.
SELECT * EXCLUDE (updated) FROM ({{updated_bars}})
UNION ALL
SELECT ticker, date, minute, label, high, low, open_price, close_price, average,
    volume, notional, numberoftrades
FROM batch ANTI JOIN minute_bars USING (ticker, date, minute)
