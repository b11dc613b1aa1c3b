SELECT ticker, date, minute, t.close_price AS stored_close, s.close_price AS staged_close,
    t.volume AS stored_volume, s.volume AS staged_volume
FROM minute_bars AS t JOIN staged_bars AS s USING (ticker, date, minute)
