WITH bars AS ({{unique_bars}}),
grid AS (
    SELECT ticker, date, unnest(range(open_minute, close_minute))::INTEGER AS clock
    FROM (SELECT DISTINCT ticker, date FROM bars) JOIN trading_days USING (date)
)
SELECT grid.ticker, grid.date, (TIME '00:00' + to_minutes(grid.clock))::VARCHAR AS minute,
    priced.close_price, grid.clock - priced.clock AS age_minutes,
    coalesce(own.volume, 0)::DECIMAL(15, 1) AS volume
FROM grid
ASOF LEFT JOIN (SELECT * FROM bars WHERE close_price > 0) AS priced
    ON priced.ticker = grid.ticker AND priced.date = grid.date AND priced.clock <= grid.clock
LEFT JOIN bars AS own
    ON own.ticker = grid.ticker AND own.date = grid.date AND own.clock = grid.clock
