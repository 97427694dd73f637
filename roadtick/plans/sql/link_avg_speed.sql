SELECT link, count(speed) AS n_speeds, avg(speed) AS avg_speed,
       CASE WHEN count(speed) > 0 THEN rank() OVER (ORDER BY avg(speed) DESC NULLS LAST) END AS speed_rank
FROM period_observations
GROUP BY link
