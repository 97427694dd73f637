SELECT link, to_timestamp(floor(epoch(time) / 30) * 30) AS slot_start,
       floor(position / 50)::BIGINT * 50 AS from_position,
       count(*) AS n_obs, count(DISTINCT name) AS n_vehicles, avg(speed) AS avg_speed, min(speed) AS min_speed
FROM observations
WHERE position >= 0
GROUP BY ALL
