SELECT name, list(DISTINCT link ORDER BY link) AS links, count(DISTINCT link) AS n_links,
       list(position ORDER BY time, seq) AS positions, count(*) AS n_positions,
       positions[1] AS first_position, positions[-1] AS last_position
FROM observations
GROUP BY name
