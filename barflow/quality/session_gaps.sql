WITH covered AS (
    SELECT ticker, date, clock, open_minute, close_minute
    FROM ({{unique_bars}}) JOIN trading_days USING (date)
    WHERE clock >= open_minute AND clock < close_minute
), grid AS (
    SELECT ticker, date, unnest(range(open_minute, close_minute)) AS clock
    FROM (SELECT DISTINCT ticker, date, open_minute, close_minute FROM covered)
), uncovered AS (
    SELECT *, clock - row_number() OVER (PARTITION BY ticker, date ORDER BY clock) AS run
    FROM grid ANTI JOIN covered USING (ticker, date, clock)
)
SELECT ticker, date, (TIME '00:00' + to_minutes(min(clock)))::VARCHAR AS first_minute,
    (TIME '00:00' + to_minutes(max(clock)))::VARCHAR AS last_minute,
    count(*)::INTEGER AS missing_minutes
FROM uncovered
GROUP BY ticker, date, run
HAVING count(*) >= 15
