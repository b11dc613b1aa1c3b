WITH cells AS (
    SELECT received_at::DATE AS received_date,
        unnest(['high', 'low', 'open', 'close', 'average', 'volume', 'notional', 'numberoftrades'])
            AS measure,
        unnest([high, low, "open", "close", average, volume, notional, numberoftrades]) AS written,
        unnest({{numeric_measures}}) AS number
    FROM (SELECT DISTINCT * FROM raw_bars)
)
SELECT received_date, measure,
    count(*) FILTER (WHERE written IS NULL) AS "nulls",
    count(*) FILTER (WHERE number = 0) AS zeros,
    count(*) FILTER (WHERE number < 0 AND written NOT ILIKE '%inf%') AS negatives,
    count(*) FILTER (WHERE number > 0 AND written NOT ILIKE '%inf%') AS positives,
    count(*) FILTER (WHERE number IS NOT NULL AND written ILIKE '%inf%') AS infinite,
    count(written) FILTER (WHERE number IS NULL) AS junk
FROM cells
GROUP BY received_date, measure
