SELECT account_id, time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(back) AS window_start,
    count(*) AS requests,
    count(*) FILTER (WHERE status IS NULL) AS transport_errors,
    count(*) FILTER (WHERE status = 429) AS throttled,
    count(*) FILTER (WHERE status >= 400 AND status <> 429) AS http_errors,
    count(*) FILTER (WHERE reason IS NULL) AS usable,
    count(reason) FILTER (WHERE status < 400) AS bad_bodies
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM ({{classified_responses}}))
GROUP BY account_id, window_start
