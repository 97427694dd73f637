WITH accepted AS (
    SELECT * EXCLUDE (broker_time), 'position' AS kind FROM reported
    UNION ALL BY NAME
    SELECT marker_seq AS seq, run_start AS time, 'marker' AS kind FROM markers
)
SELECT seq, coalesce(kind, 'reject') AS kind, name, origin, destination, time, link, position, spacing, speed
FROM topic_messages LEFT JOIN accepted USING (seq)
