WITH latest AS (
    SELECT *, ceil(epoch(time) / 60) * 60 AS snapshot_second, (snapshot_second - epoch(time))::BIGINT AS age_seconds
    FROM tracks
    WHERE age_seconds <= 30
    QUALIFY time = max(time) OVER (PARTITION BY name, snapshot_second)
), placed AS (
    SELECT *, CASE WHEN position IS NOT NULL AND isfinite(length) AND length > 0
                   THEN least(greatest(position / length, 0), 1) END AS along
    FROM latest LEFT JOIN road_links USING (link)
)
SELECT to_timestamp(snapshot_second) AS snapshot_time, name, link, position, age_seconds,
       a.x + (b.x - a.x) * along AS x, a.y + (b.y - a.y) * along AS y
FROM placed LEFT JOIN road_nodes AS a ON a.node = from_node LEFT JOIN road_nodes AS b ON b.node = to_node
