SELECT link, to_timestamp(floor(epoch(time) / 60) * 60) AS minute,
       count(*) FILTER (time < TIMESTAMPTZ '2024-06-21 16:35:30Z') AS n_expired,
       count(*) FILTER (time >= TIMESTAMPTZ '2024-06-21 16:35:30Z') AS n_kept,
       avg(speed) AS avg_speed
FROM observations
GROUP BY ALL
