WITH moves AS ({{half_hour_returns}}),
pairs AS (
    SELECT DISTINCT a.ticker AS ticker_a, b.ticker AS ticker_b
    FROM watchlists AS a JOIN watchlists AS b ON a.list_id = b.list_id AND a.ticker < b.ticker
), observed AS (
    SELECT ticker_a, ticker_b, a.log_return AS x, b.log_return AS y
    FROM pairs
    JOIN moves AS a ON a.ticker = ticker_a
    JOIN moves AS b ON b.ticker = ticker_b AND b.date = a.date AND b.half_hour = a.half_hour
)
SELECT ticker_a, ticker_b, count(*) AS observations,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM observed
GROUP BY ticker_a, ticker_b
HAVING count(*) >= 20
