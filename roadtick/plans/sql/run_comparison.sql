WITH simulated AS (
    SELECT link, count(DISTINCT name) AS n_sim, avg(v) FILTER (isfinite(v)) AS sim_speed
    FROM trip_rows WHERE on_road GROUP BY link
), observed AS (
    SELECT link, count(DISTINCT name) AS n_obs, avg(speed) AS obs_speed FROM observations GROUP BY link
)
SELECT link, coalesce(n_sim, 0) AS sim_vehicles, coalesce(n_obs, 0) AS obs_vehicles, sim_speed, obs_speed,
       sqrt(2 * (sim_vehicles - obs_vehicles) ** 2 / (sim_vehicles + obs_vehicles)) AS geh
FROM simulated FULL JOIN observed USING (link)
