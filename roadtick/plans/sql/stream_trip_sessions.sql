WITH steps AS (
    SELECT *, coalesce(epoch(time) - epoch(lag(time) OVER (PARTITION BY name ORDER BY time, seq)) > 60, true) AS opens
    FROM reported
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY name ORDER BY time, seq) AS trip FROM steps
)
SELECT name, min(time) AS start_time, max(time) AS end_time, first(link ORDER BY time, seq) AS first_link,
       last(link ORDER BY time, seq) AS last_link, count(*) AS n_positions, avg(speed) AS avg_speed
FROM numbered
GROUP BY name, trip
