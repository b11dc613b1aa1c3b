-- The records in the usable responses, with every field as text.
SELECT response_id, load_no, run_date, position, ticker,
    element ->> 'date' AS date,
    element ->> 'minute' AS minute,
    element ->> 'label' AS label,
    element ->> 'high' AS high,
    element ->> 'low' AS low,
    element ->> 'open' AS "open",
    element ->> 'close' AS "close",
    element ->> 'average' AS average,
    element ->> 'volume' AS volume,
    element ->> 'notional' AS notional,
    element ->> 'numberOfTrades' AS numberoftrades
FROM ({{response_elements}})
