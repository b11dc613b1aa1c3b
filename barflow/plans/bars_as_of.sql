WITH bars AS (
    SELECT first(bar ORDER BY load_no DESC, row_id DESC) FILTER (WHERE known) AS past,
        first(bar ORDER BY load_no DESC, row_id DESC) AS present,
        max(load_no) FILTER (WHERE known) AS load_no
    FROM (SELECT *, received_at <= TIMESTAMP '2024-02-28' AS known FROM ({{screened_feed}}))
    WHERE outcome = 'clean'
    GROUP BY bar.ticker, bar.date, bar.minute
)
SELECT past.*, load_no, past <> present AS revised_later FROM bars WHERE load_no IS NOT NULL
