WITH records AS ({{response_records}}),
staged_keys AS (
    SELECT DISTINCT run_date, bar.ticker, bar.date, bar.minute
    FROM ({{screened_records}})
    WHERE outcome = 'clean'
), new_keys AS (
    SELECT min(run_date) AS run_date
    FROM staged_keys ANTI JOIN minute_bars USING (ticker, date, minute)
    GROUP BY ticker, date, minute
), runs AS (
    SELECT run_date, count(*) AS responses, count(reason) AS skipped,
        (SELECT count(*) FROM staged_keys WHERE run_date = classified.run_date) AS staged,
        (SELECT count(*) FROM new_keys WHERE run_date = classified.run_date) AS inserted
    FROM ({{classified_responses}}) AS classified
    GROUP BY run_date
)
SELECT *, staged - inserted AS updated,
    (SELECT count(*) FROM minute_bars) + sum(inserted) OVER (ORDER BY run_date)::BIGINT
        AS table_rows
FROM runs
