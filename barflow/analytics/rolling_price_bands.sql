WITH measured AS (
    SELECT ticker, date, minute, close_price,
        CASE WHEN count(*) OVER recent = 20 THEN avg(close_price) OVER recent END AS moving_average,
        stddev_pop(close_price * 1000) OVER recent / 1000 AS deviation
    FROM ({{unique_bars}})
    WHERE close_price > 0
    WINDOW recent AS (PARTITION BY ticker ORDER BY date, minute ROWS 19 PRECEDING)
)
SELECT * EXCLUDE (deviation), moving_average - 2 * deviation AS lower_band,
    moving_average + 2 * deviation AS upper_band
FROM measured
