SELECT write_mode, date, count(*) AS row_count, coalesce(sum(volume), 0)::DECIMAL(25, 1) AS volume
FROM (
    SELECT unnest(['append', 'fail']) AS write_mode, date, volume FROM minute_bars
    UNION ALL
    SELECT unnest(['replace', 'append', 'truncate']), date, volume FROM staged_bars
)
GROUP BY write_mode, date
