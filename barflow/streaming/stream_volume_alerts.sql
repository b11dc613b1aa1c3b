WITH traded AS (
    SELECT ticker, date, minute, volume, date + minute::TIME AS moment
    FROM ({{current_feed_bars}})
    WHERE volume > 0
)
SELECT bar.ticker, bar.date, bar.minute, bar.volume, count(*) AS background_bars,
    avg(earlier.volume) AS background_volume
FROM traded AS bar
JOIN traded AS earlier ON earlier.ticker = bar.ticker AND earlier.date = bar.date
    AND earlier.moment >= bar.moment - INTERVAL 30 MINUTE AND earlier.moment < bar.moment
GROUP BY bar.ticker, bar.date, bar.minute, bar.volume
HAVING count(*) >= 5 AND bar.volume * count(*) > 5 * sum(earlier.volume)
