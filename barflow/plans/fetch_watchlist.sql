SELECT ticker,
    CASE WHEN response_id IS NULL THEN 404 ELSE status END AS status,
    CASE WHEN status IS NOT NULL THEN body END AS body,
    response_id IS NOT NULL AND reason IS NULL AS usable
FROM (SELECT DISTINCT ticker FROM watchlists WHERE ticker IS NOT NULL)
LEFT JOIN ({{newest_responses}}) USING (ticker)
