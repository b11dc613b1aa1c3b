-- The latest name of each stored ticker-day, following the renames in `actions`.
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT ticker AS old_ticker, effective_date, arg_max(new_ticker, action_id) AS new_ticker,
        lag(effective_date) OVER (PARTITION BY ticker ORDER BY effective_date) AS previous_date
    FROM actions
    WHERE kind = 'rename' AND effective_date IS NOT NULL AND new_ticker IS NOT NULL
    GROUP BY ticker, effective_date
), walk AS (
    SELECT DISTINCT ticker, date, ticker AS known_as, date AS since, 0 AS steps
    FROM minute_bars
    WHERE ticker IS NOT NULL AND date IS NOT NULL
    UNION ALL
    SELECT ticker, date, new_ticker, effective_date, steps + 1
    FROM walk JOIN changes ON old_ticker = known_as AND effective_date > since
        AND coalesce(previous_date, since) <= since
)
SELECT ticker, date, arg_max(known_as, steps) AS current_ticker, max(steps) AS renames
FROM walk
GROUP BY ticker, date
