SELECT *, false AS inserted FROM minute_bars
UNION ALL
SELECT *, true FROM staged_bars ANTI JOIN minute_bars USING (ticker, date, minute)
