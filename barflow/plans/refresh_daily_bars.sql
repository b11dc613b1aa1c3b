WITH stored_rows AS ({{merge_upsert}})
SELECT *,
    EXISTS (SELECT 1 FROM staged_bars WHERE ticker = summary.ticker AND date = summary.date)
        AS touched
FROM ({{day_summaries}}) AS summary
