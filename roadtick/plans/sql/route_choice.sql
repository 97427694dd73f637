WITH entered AS (
    SELECT * FROM trip_rows WHERE on_road
    QUALIFY link IS DISTINCT FROM lag(link) OVER (PARTITION BY name ORDER BY t, seq)
), routes AS (
    SELECT name, string_agg(link, '>' ORDER BY t, seq) AS route FROM entered GROUP BY name
)
SELECT origin, destination, route, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY origin, destination) AS share,
       avg(travel_seconds) AS avg_travel_seconds
FROM trips JOIN routes USING (name)
WHERE origin IS NOT NULL AND destination IS NOT NULL AND travel_seconds IS NOT NULL
GROUP BY origin, destination, route
