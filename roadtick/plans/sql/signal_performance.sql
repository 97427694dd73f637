WITH approaches AS (
    SELECT link, node, list_sum(signal) AS cycle_seconds, list_sum(signal[1:signal_group + 1]) AS green_end,
           green_end - signal[signal_group + 1] AS green_start
    FROM road_links JOIN road_nodes ON node = to_node
    WHERE len(list_filter(signal, lambda phase: phase > 0)) = len(signal) AND signal_group BETWEEN 0 AND len(signal) - 1
), coloured AS (
    SELECT link, node, speed >= 0 AND speed < 0.5 AS stopped,
           (epoch(time) - epoch(TIMESTAMPTZ '2024-06-21 16:20:00+00'))::BIGINT AS elapsed,
           (elapsed % cycle_seconds + cycle_seconds) % cycle_seconds BETWEEN green_start AND green_end - 1 AS green
    FROM approaches LEFT JOIN tracks USING (link)
)
SELECT link, node, count(*) FILTER (green) AS n_green, count(*) FILTER (NOT green) AS n_red,
       count(*) FILTER (green AND stopped) AS stopped_green, count(*) FILTER (NOT green AND stopped) AS stopped_red
FROM coloured
GROUP BY ALL
