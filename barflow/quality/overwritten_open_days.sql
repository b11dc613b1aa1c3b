SELECT ticker, date, count(*) AS bars,
    CASE WHEN count(*) >= 20 THEN 'strong' WHEN count(*) >= 7 THEN 'fair' ELSE 'weak' END AS evidence
FROM ({{unique_bars}})
WHERE low > 0 AND high IS DISTINCT FROM low AND open_price > 0
GROUP BY ticker, date
HAVING count(*) FILTER (WHERE open_price <> low) = 0
