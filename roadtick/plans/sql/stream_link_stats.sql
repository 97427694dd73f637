SELECT link, elapsed AS time, count(*) AS vcount, avg(speed) AS vspeed FROM run_positions GROUP BY link, elapsed
