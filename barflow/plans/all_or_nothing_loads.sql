SELECT * EXCLUDE (row_id, load_no, received_at), load_no
FROM ({{clean_feed}})
WHERE load_no NOT IN (SELECT load_no FROM ({{rejected_bars}}))
QUALIFY row_number() OVER (PARTITION BY ticker, date, minute ORDER BY load_no DESC, row_id DESC) = 1
