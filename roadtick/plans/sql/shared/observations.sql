-- Stored rows that place a named vehicle on a link at a time; non-finite measures count as null.
SELECT seq, name, origin, destination, time, link,
       CASE WHEN isfinite(position) THEN position END AS position,
       CASE WHEN isfinite(spacing) THEN spacing END AS spacing,
       CASE WHEN isfinite(speed) THEN speed END AS speed
FROM raw_positions
WHERE name <> 'null' AND link IS NOT NULL AND time IS NOT NULL
