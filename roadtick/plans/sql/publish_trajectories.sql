SELECT seq, name, orig AS origin, dest AS destination, wire_time AS time, link,
       CASE WHEN isfinite(x) THEN x END AS position,
       CASE WHEN isfinite(s) THEN s END AS spacing,
       CASE WHEN isfinite(v) THEN v END AS speed
FROM published
UNION ALL
SELECT -1, 'null', 'null', 'null', '21/06/2024 16:20:00', 'null', NULL, NULL, NULL
