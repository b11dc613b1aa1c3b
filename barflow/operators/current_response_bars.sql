-- The newest delivery of each bar among `records` that came from responses.
SELECT bar.* FROM ({{screened_records}})
WHERE outcome = 'clean'
QUALIFY row_number() OVER (
    PARTITION BY bar.ticker, bar.date, bar.minute
    ORDER BY load_no DESC, response_id DESC, position DESC) = 1
