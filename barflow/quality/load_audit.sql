WITH ranked AS (
    SELECT row_id, load_no, outcome, rank() OVER (
        PARTITION BY outcome, bar.ticker, bar.date, bar.minute
        ORDER BY load_no DESC, row_id DESC) AS place
    FROM ({{screened_feed}})
)
SELECT load_no, count(*) AS delivered, count(*) - count(DISTINCT row_id) AS repeated,
    count(DISTINCT row_id) FILTER (WHERE outcome NOT IN ('clean', 'empty')) AS rejected,
    count(DISTINCT row_id) FILTER (WHERE outcome = 'empty') AS empty_rows,
    count(DISTINCT row_id) FILTER (WHERE outcome = 'clean' AND place > 1) AS superseded,
    count(DISTINCT row_id) FILTER (WHERE outcome = 'clean' AND place = 1) AS current_rows
FROM ranked
GROUP BY load_no
