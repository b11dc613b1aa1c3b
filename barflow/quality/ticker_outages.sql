WITH days AS (
    SELECT ticker, run_date, count(*) AS requests, count(reason) = count(*) AS failed
    FROM ({{classified_responses}})
    GROUP BY ticker, run_date
), runs AS (
    SELECT *, max(run_date) OVER (PARTITION BY ticker) AS latest,
        row_number() OVER (PARTITION BY ticker ORDER BY run_date)
            - row_number() OVER (PARTITION BY ticker, failed ORDER BY run_date) AS run
    FROM days
)
SELECT ticker, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS failed_days,
    sum(requests)::BIGINT AS requests, max(run_date) = latest AS ongoing
FROM runs
WHERE failed
GROUP BY ticker, latest, run
