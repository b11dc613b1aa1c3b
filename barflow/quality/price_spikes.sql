WITH surrounded AS (
    SELECT ticker, date, minute, close_price,
        median(close_price::DECIMAL(11, 4)) OVER around AS neighbour_median,
        count(*) OVER around::INTEGER AS neighbours
    FROM ({{unique_bars}})
    WHERE close_price > 0
    WINDOW around AS (
        PARTITION BY ticker, date ORDER BY minute
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT * FROM surrounded
WHERE neighbours >= 4 AND abs(close_price - neighbour_median) > 0.1 * neighbour_median
