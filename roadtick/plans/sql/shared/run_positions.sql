-- The positions that follow the first marker and are not dated before it.
SELECT reported.*, (epoch(time) - epoch(run_start))::BIGINT AS elapsed
FROM reported JOIN (SELECT * FROM markers ORDER BY marker_seq LIMIT 1) ON seq > marker_seq AND time >= run_start
