WITH actions AS (
    SELECT * FROM corporate_actions WHERE effective_date <= (SELECT max(date) FROM minute_bars)
), known AS (
    SELECT ticker AS tidy, arg_max(current_ticker, date) AS current_ticker
    FROM ({{current_names}})
    GROUP BY ticker
), entries AS (
    SELECT list_id, ticker, count(*) AS times,
        nullif(upper(regexp_replace(ticker, '[\s\p{Z}]', '', 'g')), '') AS tidy
    FROM watchlists
    GROUP BY list_id, ticker
), checked AS (SELECT * FROM entries LEFT JOIN known USING (tidy))
SELECT list_id, ticker, 'misspelled' AS problem, tidy AS suggestion
FROM checked WHERE tidy <> ticker
UNION ALL
SELECT list_id, ticker, 'renamed', current_ticker FROM checked WHERE current_ticker <> tidy
UNION ALL
SELECT list_id, ticker, 'blank', NULL FROM checked WHERE tidy IS NULL
UNION ALL
SELECT list_id, ticker, 'repeated', NULL FROM checked WHERE times > 1
UNION ALL
SELECT list_id, ticker, 'unknown', NULL
FROM checked WHERE tidy IS NOT NULL AND current_ticker IS NULL
