-- One stored bar per usable key, with `clock` in minutes after midnight.
WITH stored_rows AS (SELECT * FROM minute_bars)
SELECT *, TRY_CAST(minute[1:2] AS INTEGER) * 60 + TRY_CAST(minute[4:5] AS INTEGER) AS clock
FROM ({{preferred_rows}})
