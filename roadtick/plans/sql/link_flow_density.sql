WITH minutes AS (
    SELECT link, to_timestamp(floor(epoch(time) / 60) * 60) AS minute, count(*) AS n_obs, avg(speed) AS avg_speed
    FROM tracks GROUP BY ALL
)
SELECT link, minute, n_obs,
       CASE WHEN isfinite(length) AND length > 0 AND coalesce(number_of_lanes, 1) > 0
            THEN n_obs / 12 / (length / 1000) / coalesce(number_of_lanes, 1) END AS density,
       avg_speed, density * avg_speed * 3.6 AS flow,
       CASE WHEN isfinite(free_flow_speed) AND free_flow_speed > 0 THEN avg_speed / free_flow_speed END AS speed_ratio
FROM minutes JOIN road_links USING (link)
