WITH half_hours AS (
    SELECT ticker, date, (TIME '00:00' + to_minutes(clock // 30 * 30))::VARCHAR AS start_minute,
        sum(volume) AS traded
    FROM ({{unique_bars}})
    WHERE volume > 0
    GROUP BY ALL
)
SELECT ticker, start_minute, sum(traded)::DECIMAL(25, 1) AS volume, count(*) AS active_days,
    median(traded::DOUBLE) AS median_volume,
    sum(traded)::DOUBLE / sum(sum(traded)) OVER (PARTITION BY ticker)::DOUBLE AS volume_share
FROM half_hours
GROUP BY ticker, start_minute
