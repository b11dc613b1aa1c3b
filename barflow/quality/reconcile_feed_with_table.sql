WITH minutes AS (
    SELECT ticker, date, minute, count(f.ticker) > 0 AS in_feed, count(t.ticker) > 0 AS in_table,
        bool_and(coalesce(f.label = t.label AND f.high = t.high AND f.low = t.low
            AND f.open_price = t.open_price AND f.close_price = t.close_price
            AND f.average = t.average AND f.volume = t.volume AND f.notional = t.notional
            AND f.numberoftrades = t.numberoftrades, false)) AS alike
    FROM ({{current_feed_bars}}) AS f FULL JOIN minute_bars AS t USING (ticker, date, minute)
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND minute IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, date,
    count(*) FILTER (WHERE NOT in_table) AS feed_only,
    count(*) FILTER (WHERE NOT in_feed) AS table_only,
    count(*) FILTER (WHERE alike) AS matching,
    count(*) FILTER (WHERE in_feed AND in_table AND NOT alike) AS differing
FROM minutes
GROUP BY ticker, date
