WITH days AS (
    SELECT ticker, date, {{price_summary}} FROM ({{unique_bars}}) GROUP BY ticker, date
), changes AS (
    -- Whole numbers keep the rounding to millionths exact.
    SELECT *, (open_price * 1000)::HUGEINT AS base, (close_price * 1000)::HUGEINT - base AS move,
        sign(move) * ((abs(move) * 2000000 + base) // (2 * base)) AS millionths
    FROM days
)
SELECT date, CASE WHEN millionths > 0 THEN 'gainer' ELSE 'loser' END AS side,
    row_number() OVER (
        PARTITION BY date, millionths > 0 ORDER BY abs(millionths) DESC, ticker)::INTEGER AS place,
    ticker, open_price, close_price,
    (millionths::DECIMAL(24, 0) * 0.000001)::DECIMAL(18, 6) AS price_change
FROM changes
WHERE millionths <> 0
QUALIFY place <= 10
