SELECT bar.ticker, bar.date, bar.minute, max(load_no) AS current_load,
    last(load_no ORDER BY received_at, load_no) AS stale_load, max(received_at) AS stale_received_at
FROM ({{screened_feed}})
WHERE outcome = 'clean'
GROUP BY bar.ticker, bar.date, bar.minute
HAVING last(bar ORDER BY load_no, row_id) <> last(bar ORDER BY received_at, load_no, row_id)
