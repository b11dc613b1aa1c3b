SELECT *, count(*) OVER (
    PARTITION BY account_id ORDER BY epoch_us(fetched_at) RANGE 999999 PRECEDING
) AS requests_in_second
FROM (SELECT DISTINCT response_id, account_id, fetched_at, status FROM api_responses)
QUALIFY requests_in_second > 5
