-- The newest delivery of each bar in the raw feed.
SELECT * FROM ({{clean_feed}})
QUALIFY row_number() OVER (PARTITION BY ticker, date, minute ORDER BY load_no DESC, row_id DESC) = 1
