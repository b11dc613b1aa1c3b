SELECT ticker, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM raw_bars
WHERE ticker IS NOT NULL
GROUP BY ticker
QUALIFY estimated_rows * 500 >= total_rows
