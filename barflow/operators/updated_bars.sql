-- Each stored row, replaced by the row of `batch` with its key if there is exactly one.
WITH lone AS (
    SELECT ticker, date, minute, label, high, low, open_price, close_price, average,
        volume, notional, numberoftrades
    FROM batch
    QUALIFY count(*) OVER (PARTITION BY ticker, date, minute) = 1
)
SELECT lone.*, true AS updated FROM lone JOIN minute_bars USING (ticker, date, minute)
UNION ALL
SELECT *, false FROM minute_bars ANTI JOIN lone USING (ticker, date, minute)
