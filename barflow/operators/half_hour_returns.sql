-- Log returns between the last closes of adjacent half hours of one day.
WITH prices AS (
    SELECT ticker, date, clock // 30 AS half_hour, arg_max(close_price, minute)::DOUBLE AS price
    FROM ({{unique_bars}})
    WHERE close_price > 0
    GROUP BY ALL
)
SELECT later.ticker, later.date, later.half_hour, ln(later.price / earlier.price) AS log_return
FROM prices AS later
JOIN prices AS earlier ON earlier.ticker = later.ticker AND earlier.date = later.date
    AND earlier.half_hour = later.half_hour - 1
