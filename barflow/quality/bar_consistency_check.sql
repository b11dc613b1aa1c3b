WITH checked AS (
    SELECT ticker, date, minute, unnest([
        CASE WHEN ticker IS NULL OR date IS NULL OR minute IS NULL THEN 'null_key' END,
        CASE WHEN len(list_filter(measures, lambda m: m <> 0)) < 8 THEN 'missing_value' END,
        CASE WHEN list_min(measures) < 0 THEN 'negative_value' END,
        CASE WHEN high > 0 AND low > 0 AND high < low THEN 'high_below_low' END,
        CASE WHEN low > 0 AND high >= low AND len(list_filter(
            [open_price, close_price, average], lambda p: p > 0 AND p NOT BETWEEN low AND high)) > 0
            THEN 'price_outside_range' END,
        CASE WHEN average > 0 AND volume > 0 AND notional > 0
            AND abs(average::DECIMAL(20, 3) * volume - notional) > 1 + 0.01 * notional
            THEN 'notional_mismatch' END
    ]) AS rule
    FROM (
        SELECT *, [high, low, open_price, close_price, average, volume, notional, numberoftrades]
            AS measures
        FROM minute_bars
    )
)
SELECT * FROM checked WHERE rule IS NOT NULL
