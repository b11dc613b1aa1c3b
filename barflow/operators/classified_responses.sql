-- Each response once, with the reason for skipping it; null if it is usable.
SELECT * EXCLUDE (parsed), CASE
    WHEN status IS NULL THEN 'transport_error'
    WHEN status >= 400 THEN 'http_error'
    WHEN parsed IS NULL THEN 'invalid_json'
    WHEN json(parsed)::VARCHAR IN ('[]', '{}', 'null') THEN 'empty'
    WHEN json_type(parsed) <> 'ARRAY' OR list_distinct(json_type(parsed, '$[*]')) <> ['OBJECT']
        THEN 'not_records'
    END AS reason
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM api_responses)
