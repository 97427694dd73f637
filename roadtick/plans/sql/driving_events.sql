WITH steps AS (
    SELECT name, speed, isfinite(free_flow_speed) AND speed > free_flow_speed AS speeding,
           epoch(lead(time) OVER along) - epoch(time) AS gap,
           CASE WHEN gap <= 15 THEN (speed - lead(speed) OVER along) / gap END AS deceleration
    FROM tracks LEFT JOIN road_links USING (link)
    WHERE speed >= 0
    WINDOW along AS (PARTITION BY name ORDER BY time)
)
SELECT name, count(*) AS n_obs, max(speed) AS max_speed, count(*) FILTER (speeding) AS n_speeding,
       count(*) FILTER (deceleration >= 3) AS n_hard_brakes, max(deceleration) AS max_deceleration
FROM steps
GROUP BY name
