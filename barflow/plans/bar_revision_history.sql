WITH deliveries AS (
    SELECT bar.ticker, bar.date, bar.minute, load_no, arg_max(bar, row_id) AS delivered
    FROM ({{screened_feed}})
    WHERE outcome = 'clean'
    GROUP BY ALL
), changes AS (
    SELECT *, delivered IS DISTINCT FROM lag(delivered) OVER (
        PARTITION BY ticker, date, minute ORDER BY load_no) AS changed
    FROM deliveries
), numbered AS (
    SELECT *, count(*) FILTER (WHERE changed) OVER (
        PARTITION BY ticker, date, minute ORDER BY load_no)::INTEGER AS version
    FROM changes
), versions AS (
    SELECT delivered, version, min(load_no) AS from_load, count(*) AS loads
    FROM numbered
    GROUP BY ALL
)
SELECT delivered.*, version, from_load,
    lead(from_load) OVER (
        PARTITION BY delivered.ticker, delivered.date, delivered.minute ORDER BY version
    ) AS to_load,
    loads
FROM versions
