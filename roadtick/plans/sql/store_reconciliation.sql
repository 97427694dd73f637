WITH raw AS (
    SELECT link, (epoch(time) - epoch(TIMESTAMPTZ '2024-06-21 16:20:00+00'))::BIGINT AS time, count(*) AS n_raw
    FROM observations GROUP BY ALL
), stats AS (
    SELECT link, time, sum(vcount)::BIGINT AS n_stats FROM stored_link_stats GROUP BY ALL
)
SELECT link, time, coalesce(n_raw, 0) AS raw_count, coalesce(n_stats, 0) AS stats_count,
       CASE WHEN stats_count = 0 THEN 'raw_only' WHEN raw_count = 0 THEN 'stats_only' ELSE 'differs' END AS status
FROM raw FULL JOIN stats USING (link, time)
WHERE time >= 0 AND link <> 'null' AND raw_count <> stats_count
