-- Moves between two links within 15 seconds.
SELECT name, time, link, destination, lead(link) OVER along AS next_link
FROM tracks
WINDOW along AS (PARTITION BY name ORDER BY time)
QUALIFY next_link <> link AND epoch(lead(time) OVER along) - epoch(time) <= 15
