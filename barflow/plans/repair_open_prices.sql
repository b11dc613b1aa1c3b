SELECT t.* REPLACE (coalesce(f.open_price, t.open_price) AS open_price),
    f.ticker IS NOT NULL AS repaired
FROM minute_bars AS t
LEFT JOIN ({{current_feed_bars}}) AS f
    ON f.ticker = t.ticker AND f.date = t.date AND f.minute = t.minute
    AND f.low = t.low AND f.low = t.open_price AND f.open_price > 0 AND f.open_price <> t.open_price
