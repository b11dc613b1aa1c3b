WITH prices AS (
    SELECT ticker, date, clock, (close_price * 1000)::DOUBLE AS price
    FROM ({{unique_bars}})
    WHERE close_price > 0
), moves AS (
    SELECT own.ticker, ln(own.price / lag(own.price) OVER today) AS y,
        ln(market.price / lag(market.price) OVER today) AS x
    FROM (SELECT * FROM prices WHERE ticker <> 'ZZINDEX') AS own
    ASOF LEFT JOIN (SELECT * FROM prices WHERE ticker = 'ZZINDEX') AS market
        ON market.date = own.date AND market.clock <= own.clock
    WINDOW today AS (PARTITION BY own.ticker, own.date ORDER BY own.clock)
)
SELECT ticker, count(*) AS observations,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM moves
WHERE x IS NOT NULL
GROUP BY ticker
HAVING count(*) >= 20
