WITH members AS (
    SELECT marker_seq, name, time FROM reported ASOF JOIN markers ON seq > marker_seq
)
SELECT marker_seq, run_start, count(name) AS n_positions, count(DISTINCT name) AS n_vehicles,
       (epoch(min(time)) - epoch(run_start))::BIGINT AS first_elapsed,
       (epoch(max(time)) - epoch(run_start))::BIGINT AS last_elapsed
FROM markers LEFT JOIN members USING (marker_seq)
GROUP BY marker_seq, run_start
