SELECT DISTINCT response_id, load_no, account_id, ticker, run_date, fetched_at, status, body
FROM api_responses
