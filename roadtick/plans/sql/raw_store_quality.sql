WITH judged AS (
    SELECT p.*, r.link AS road, r.length, min(seq) OVER (PARTITION BY name, time) AS first_seq
    FROM raw_positions AS p LEFT JOIN road_links AS r USING (link)
), counts AS (
    SELECT count(*) AS n_stored,
           count(*) FILTER (name = 'null') AS marker,
           count(*) FILTER (name IS NULL) AS no_name,
           count(*) FILTER (time IS NULL) AS no_time,
           count(*) FILTER (link IS NULL) AS no_link,
           count(*) FILTER (link IS NOT NULL AND road IS NULL) AS unknown_link,
           count(*) FILTER (position IS NULL OR NOT isfinite(position) OR position < 0 OR position > length)
               AS bad_position,
           count(*) FILTER (speed IS NULL OR NOT isfinite(speed) OR speed < 0) AS bad_speed,
           count(*) FILTER (time < TIMESTAMPTZ '2024-06-21 16:20:00+00') AS before_start,
           count(*) FILTER (name IS NOT NULL AND time IS NOT NULL AND seq > first_seq) AS repeat
    FROM judged
)
SELECT rule, n_rows, n_rows / greatest(n_stored, 1) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_stored)) INTO NAME rule VALUE n_rows)
