SELECT link, avg(speed) AS avg_speed
FROM period_observations
GROUP BY link
QUALIFY avg_speed = max(avg_speed) OVER ()
