SELECT link, to_timestamp((floor(epoch(time) / 60) - minutes_back) * 60) AS window_start, count(*) AS n_positions,
       avg(speed) AS avg_speed, max(speed) AS max_speed
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM reported)
WHERE epoch_us(broker_time) - epoch_us(time) <= 60000000
GROUP BY ALL
