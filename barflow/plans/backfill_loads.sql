WITH batch AS ({{current_feed_bars}})
SELECT * FROM ({{merged_bars}})
