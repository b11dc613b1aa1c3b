SELECT response_id, position, load_no, ticker, date, minute, label,
    n[1] AS high, n[2] AS low, n[3] AS open_price, n[4] AS close_price, n[5] AS average,
    n[6] AS volume, n[7] AS notional, n[8] AS numberoftrades
FROM (SELECT *, {{numeric_measures}} AS n FROM ({{response_records}}))
