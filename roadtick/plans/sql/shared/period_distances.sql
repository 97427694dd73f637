-- Each vehicle's route distance in the standing range.
SELECT name, count(DISTINCT link) AS n_links, count(*) AS n_positions,
       CASE WHEN count(*) = 1 THEN 0
            ELSE (n_links - 1) * 500 + last(position ORDER BY time, seq) - first(position ORDER BY time, seq)
       END AS route_distance
FROM period_observations
GROUP BY name
