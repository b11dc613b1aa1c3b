WITH records AS (
    SELECT * FROM ({{response_records}})
    WHERE response_id IN (SELECT response_id FROM ({{newest_responses}}))
), batch AS ({{current_response_bars}})
SELECT * FROM ({{merged_bars}})
