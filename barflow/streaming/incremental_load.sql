WITH records AS ({{response_records}}), batch AS ({{current_response_bars}})
SELECT * FROM ({{merged_bars}})
