WITH sums AS (
    SELECT ticker, date, minute,
        sum(if(volume > 0 AND notional > 0, volume, 0)) OVER today::DECIMAL(25, 1) AS volume_so_far,
        sum(if(volume > 0 AND notional > 0, notional, 0)) OVER today::DECIMAL(30, 1)
            AS notional_so_far
    FROM ({{unique_bars}})
    WINDOW today AS (PARTITION BY ticker, date ORDER BY minute)
)
SELECT *, notional_so_far::DOUBLE / nullif(volume_so_far, 0)::DOUBLE AS vwap FROM sums
