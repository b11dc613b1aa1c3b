WITH records AS (
    SELECT * FROM ({{response_records}}) WHERE ticker IN (SELECT ticker FROM watchlists)
), batch AS ({{current_response_bars}})
SELECT * FROM ({{merged_bars}})
