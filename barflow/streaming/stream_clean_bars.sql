SELECT DISTINCT * FROM ({{clean_feed}})
