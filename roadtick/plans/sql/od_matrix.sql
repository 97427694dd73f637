SELECT origin, destination, count(*) AS n_trips, count(travel_seconds) AS n_finished,
       avg(travel_seconds) AS avg_travel_seconds, max(travel_seconds) AS max_travel_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY origin) AS origin_share
FROM trips
WHERE origin IS NOT NULL AND destination IS NOT NULL
GROUP BY origin, destination
