SELECT * EXCLUDE (received_at) FROM ({{clean_feed}})
