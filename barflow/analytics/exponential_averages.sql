WITH RECURSIVE series AS MATERIALIZED (
    SELECT ticker, date, minute, close_price, close_price::DOUBLE AS price,
        row_number() OVER (PARTITION BY ticker ORDER BY date, minute) AS place
    FROM ({{unique_bars}})
    WHERE close_price > 0
), averages AS (
    SELECT ticker, place, price AS ema_12, price AS ema_26 FROM series WHERE place = 1
    UNION ALL
    SELECT series.ticker, series.place,
        2 / 13 * price + 11 / 13 * ema_12, 2 / 27 * price + 25 / 27 * ema_26
    FROM averages
    JOIN series ON series.ticker = averages.ticker AND series.place = averages.place + 1
)
SELECT ticker, date, minute, close_price, ema_12, ema_26
FROM series JOIN averages USING (ticker, place)
