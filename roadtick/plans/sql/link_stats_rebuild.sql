SELECT link, (epoch(time) - epoch(TIMESTAMPTZ '2024-06-21 16:20:00+00'))::BIGINT AS time, count(*) AS vcount,
       avg(speed) AS vspeed, sum(speed) AS speed_sum, count(speed) AS speed_n
FROM observations
WHERE observations.time >= TIMESTAMPTZ '2024-06-21 16:20:00+00'
GROUP BY ALL
