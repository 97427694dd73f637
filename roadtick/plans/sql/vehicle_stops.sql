WITH marked AS (
    SELECT *, coalesce(speed >= 0 AND speed < 0.5, false) AS stands FROM tracks
), steps AS (
    SELECT *, coalesce(lag(stands) OVER along AND lag(link) OVER along = link
                       AND epoch(time) - epoch(lag(time) OVER along) <= 15, false) AS goes_on
    FROM marked
    WINDOW along AS (PARTITION BY name ORDER BY time)
)
SELECT name, min(time) AS start_time, max(time) AS end_time, link, count(*) AS n_obs,
       first(position ORDER BY time) AS position
FROM (SELECT *, sum((NOT goes_on)::INT) OVER (PARTITION BY name ORDER BY time) AS stop FROM steps WHERE stands)
GROUP BY name, link, stop
