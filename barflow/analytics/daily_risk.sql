WITH moves AS (
    SELECT ticker, date, ln(price / lag(price) OVER today) AS log_return,
        1 - price / max(price) OVER today AS drawdown
    FROM (SELECT *, close_price::DOUBLE AS price FROM ({{unique_bars}}) WHERE close_price > 0)
    WINDOW today AS (PARTITION BY ticker, date ORDER BY minute)
)
SELECT ticker, date, count(log_return) AS return_count,
    sqrt(sum(log_return * log_return)) AS realized_volatility, max(drawdown) AS max_drawdown
FROM moves
GROUP BY ticker, date
HAVING count(*) >= 2
