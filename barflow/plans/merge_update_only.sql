WITH batch AS (SELECT * FROM staged_bars)
SELECT * FROM ({{updated_bars}})
