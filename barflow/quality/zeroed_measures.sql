WITH cells AS (
    SELECT ticker, date, minute, load_no, row_id,
        unnest(['high', 'low', 'open_price', 'close_price', 'average', 'volume', 'notional',
            'numberoftrades']) AS measure,
        unnest([high, low, open_price, close_price, average, volume, notional,
            numberoftrades])::DECIMAL(22, 3) AS amount
    FROM ({{clean_feed}})
)
SELECT ticker, date, minute, measure,
    last(amount ORDER BY load_no, row_id) FILTER (WHERE amount <> 0) AS "last_value",
    max(load_no) FILTER (WHERE amount <> 0) AS load_no
FROM cells
GROUP BY ticker, date, minute, measure
HAVING last(amount ORDER BY cells.load_no, row_id) = 0 AND bool_or(amount <> 0)
