WITH staged AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id,
        count(*) OVER (PARTITION BY ticker, date, minute) AS copies
    FROM staged_bars
), compared AS (
    SELECT s.ticker, s.date, s.minute, s.copies, count(t.ticker) AS target_rows, concat_ws(',',
        max('label') FILTER (WHERE s.label IS DISTINCT FROM t.label),
        max('high') FILTER (WHERE s.high IS DISTINCT FROM t.high),
        max('low') FILTER (WHERE s.low IS DISTINCT FROM t.low),
        max('open_price') FILTER (WHERE s.open_price IS DISTINCT FROM t.open_price),
        max('close_price') FILTER (WHERE s.close_price IS DISTINCT FROM t.close_price),
        max('average') FILTER (WHERE s.average IS DISTINCT FROM t.average),
        max('volume') FILTER (WHERE s.volume IS DISTINCT FROM t.volume),
        max('notional') FILTER (WHERE s.notional IS DISTINCT FROM t.notional),
        max('numberoftrades') FILTER (WHERE s.numberoftrades IS DISTINCT FROM t.numberoftrades)
    ) AS differences
    FROM staged AS s
    LEFT JOIN minute_bars AS t ON s.ticker = t.ticker AND s.date = t.date AND s.minute = t.minute
    GROUP BY s.id, s.ticker, s.date, s.minute, s.copies
)
SELECT ticker, date, minute, target_rows,
    CASE WHEN target_rows = 0 THEN 'insert' WHEN copies > 1 THEN 'conflict'
        WHEN differences <> '' THEN 'update' ELSE 'unchanged' END AS action,
    CASE WHEN action = 'update' THEN differences END AS changed_columns
FROM compared
