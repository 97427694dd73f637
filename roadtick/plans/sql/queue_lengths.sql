WITH queues AS (
    SELECT link, time, count(*) AS size, length - min(position) AS reach
    FROM tracks JOIN road_links USING (link)
    WHERE speed >= 0 AND speed < 0.5 AND isfinite(length) AND position BETWEEN 0 AND length
    GROUP BY link, time, length
)
SELECT link, to_timestamp(floor(epoch(time) / 60) * 60) AS minute, max(size) AS max_size,
       first(time ORDER BY size DESC, time) AS peak_time, max(reach) AS max_reach
FROM queues
GROUP BY ALL
