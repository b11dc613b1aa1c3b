WITH feeds AS (
    SELECT 'raw' AS feed, row_id, load_no, received_at, ticker, date, minute, label,
        {{numeric_measures}} AS n
    FROM raw_bars
    UNION ALL BY NAME
    SELECT 'legacy' AS feed, ticker, date, minute, venue, list_transform(
        [high, low, "open", "close", NULL, volume, notional, numberoftrades],
        lambda v: CASE WHEN NOT isnan(v) THEN v END) AS n
    FROM legacy_bars
)
SELECT feed, row_id, load_no, received_at, ticker, date, minute, label, venue,
    n[1] AS high, n[2] AS low, n[3] AS open_price, n[4] AS close_price, n[5] AS average,
    n[6] AS volume, n[7] AS notional, n[8] AS numberoftrades
FROM feeds
