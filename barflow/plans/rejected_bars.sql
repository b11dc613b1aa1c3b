SELECT DISTINCT row_id, load_no, ticker, date, minute, label, outcome AS reason
FROM ({{screened_feed}})
WHERE outcome NOT IN ('clean', 'empty')
