-- Each row of the raw feed with its typed bar and its outcome.
WITH records AS (SELECT * FROM raw_bars)
SELECT * FROM ({{screened_records}})
