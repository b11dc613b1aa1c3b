-- The newest saved response of each listed ticker.
SELECT * FROM ({{classified_responses}})
WHERE ticker IN (SELECT ticker FROM watchlists)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY load_no DESC, response_id DESC) = 1
