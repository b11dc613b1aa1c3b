-- The bars of the raw feed, with repeats.
SELECT row_id, load_no, received_at, bar.* FROM ({{screened_feed}}) WHERE outcome = 'clean'
