WITH expected AS (
    SELECT ticker, unnest((
        SELECT list(date) FROM trading_days
        WHERE date BETWEEN (SELECT min(date) FROM minute_bars)
            AND (SELECT max(run_date) FROM api_responses))) AS date
    FROM (SELECT DISTINCT ticker FROM watchlists WHERE ticker IS NOT NULL)
)
SELECT e.ticker, e.date, count(response_id) AS attempts,
    first(status ORDER BY load_no DESC, response_id DESC) AS last_status
FROM (SELECT * FROM expected ANTI JOIN minute_bars USING (ticker, date)) AS e
LEFT JOIN ({{classified_responses}}) AS r ON r.ticker = e.ticker AND r.run_date = e.date
GROUP BY e.ticker, e.date
HAVING count(reason) = count(response_id)
