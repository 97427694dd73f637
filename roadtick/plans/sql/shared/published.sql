-- The export rows that go on the topic, with their wire time.
SELECT *, strftime(TIMESTAMP '2024-06-21 16:20:00' + to_seconds(t), '%d/%m/%Y %H:%M:%S') AS wire_time
FROM trajectories
WHERE t >= 0 AND t % 5 = 0 AND coalesce(link, '') NOT IN ('waiting_at_origin_node', 'trip_end')
