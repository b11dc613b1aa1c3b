-- The JSON objects in the usable responses.
SELECT response_id, load_no, run_date, ticker,
    (generate_subscripts(elements, 1) - 1)::INTEGER AS position, unnest(elements) AS element
FROM (
    SELECT *, json_extract(CASE WHEN reason IS NULL THEN body END, '$[*]') AS elements
    FROM ({{classified_responses}})
)
