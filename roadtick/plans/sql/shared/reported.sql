-- The positions on the topic.
SELECT seq, name, origin, destination, time, link, position, spacing, speed, broker_time
FROM decoded
WHERE name <> 'null' AND link IS NOT NULL AND time IS NOT NULL
