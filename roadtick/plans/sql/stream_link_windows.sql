SELECT link, to_timestamp(floor(epoch(time) / 60) * 60) AS window_start, count(*) AS n_positions,
       count(DISTINCT name) AS n_vehicles, avg(speed) AS avg_speed
FROM reported
GROUP BY ALL
