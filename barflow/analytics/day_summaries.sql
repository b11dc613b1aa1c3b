-- One bar per ticker and date of `stored_rows`.
SELECT ticker, date, {{price_summary}}, {{activity_totals}},
    sum(notional) FILTER (WHERE volume > 0 AND notional > 0)::DOUBLE
        / sum(volume) FILTER (WHERE volume > 0 AND notional > 0)::DOUBLE AS vwap,
    count(*) AS bars
FROM ({{preferred_rows}})
GROUP BY ticker, date
