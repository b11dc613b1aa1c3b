-- One row of `stored_rows` per usable key, with the number of rows that had the key.
SELECT *, count(*) OVER (PARTITION BY ticker, date, minute) AS copies
FROM stored_rows
WHERE ticker IS NOT NULL AND date IS NOT NULL
    AND regexp_full_match(minute, '([01][0-9]|2[0-3]):[0-5][0-9]:00')
QUALIFY row_number() OVER (
    PARTITION BY ticker, date, minute
    ORDER BY volume DESC NULLS LAST, label DESC NULLS LAST, high DESC NULLS LAST,
        low DESC NULLS LAST, open_price DESC NULLS LAST, close_price DESC NULLS LAST,
        average DESC NULLS LAST, notional DESC NULLS LAST, numberoftrades DESC NULLS LAST) = 1
