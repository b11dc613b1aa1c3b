SELECT response_id, load_no, ticker, run_date, status, reason
FROM ({{classified_responses}})
WHERE reason IS NOT NULL
