-- The first observation of each stay on a link, with the number of its unbroken track.
WITH steps AS (
    SELECT name, time, link, lag(link) OVER along AS previous_link,
           coalesce(epoch(time) - epoch(lag(time) OVER along) > 15, true) AS opens_track
    FROM tracks
    WINDOW along AS (PARTITION BY name ORDER BY time)
)
SELECT name, time, link, sum(opens_track::INT) OVER (PARTITION BY name ORDER BY time) AS track
FROM steps
WHERE opens_track OR link <> previous_link
