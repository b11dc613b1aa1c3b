WITH records AS (
    SELECT ticker, minute, NULL::VARCHAR AS label, NULL::VARCHAR AS average,
        CASE WHEN regexp_full_match(date, '[0-9]{8}')
            THEN date[1:4] || '-' || date[5:6] || '-' || date[7:8] END AS date,
        high::VARCHAR AS high, low::VARCHAR AS low, "open"::VARCHAR AS "open",
        "close"::VARCHAR AS "close", volume::VARCHAR AS volume, notional::VARCHAR AS notional,
        numberoftrades::VARCHAR AS numberoftrades
    FROM legacy_bars
), cleaned AS (
    SELECT DISTINCT bar.* FROM ({{screened_records}}) WHERE outcome = 'clean'
)
SELECT * FROM minute_bars
UNION ALL
SELECT * FROM cleaned ANTI JOIN minute_bars USING (ticker, date, minute)
