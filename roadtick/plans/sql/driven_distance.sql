WITH steps AS (
    SELECT name, epoch(lead(time) OVER along) - epoch(time) AS gap, lead(link) OVER along <> link AS changes,
           if(changes, length, 0) - position + lead(position) OVER along AS metres
    FROM tracks JOIN road_links USING (link)
    WHERE isfinite(length) AND position BETWEEN 0 AND length
    WINDOW along AS (PARTITION BY name ORDER BY time)
)
SELECT name, coalesce(sum(metres) FILTER (gap <= 60), 0) AS distance,
       coalesce(sum(gap) FILTER (gap <= 60), 0)::BIGINT AS seconds,
       count(*) FILTER (gap <= 60 AND changes) AS n_link_changes
FROM steps
GROUP BY name
