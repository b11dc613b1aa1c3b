WITH splits AS (
    SELECT ticker, effective_date, arg_max(shares_after / shares_before, action_id) AS ratio
    FROM corporate_actions
    WHERE kind = 'split' AND effective_date IS NOT NULL AND shares_after > 0 AND shares_before > 0
    GROUP BY ticker, effective_date
), factored AS (
    SELECT *, (
        SELECT coalesce(product(ratio), 1) FROM splits
        WHERE splits.ticker = bars.ticker AND effective_date > bars.date) AS factor
    FROM minute_bars AS bars
)
SELECT ticker, date, minute, factor, high / factor AS high, low / factor AS low,
    open_price / factor AS open_price, close_price / factor AS close_price,
    average / factor AS average, volume * factor AS volume
FROM factored
