-- Export rows that say where a named vehicle was when.
SELECT *, link NOT IN ('waiting_at_origin_node', 'trip_end') AS on_road
FROM trajectories
WHERE name IS NOT NULL AND t IS NOT NULL AND link IS NOT NULL
