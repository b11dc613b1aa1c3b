SELECT * EXCLUDE (row_id, load_no, received_at), load_no
FROM ({{clean_feed}})
QUALIFY row_number() OVER (
    PARTITION BY ticker ORDER BY date DESC, minute DESC, load_no DESC, row_id DESC) = 1
