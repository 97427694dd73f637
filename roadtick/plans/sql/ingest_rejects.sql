SELECT seq,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'not_object'
            WHEN name IS NULL THEN 'no_name'
            WHEN time IS NULL THEN 'bad_time'
            WHEN link IS NULL THEN 'no_link'
            ELSE 'before_start' END AS reason,
       coalesce(octet_length(value), 0) AS n_bytes
FROM decoded ANTI JOIN run_positions USING (seq) ANTI JOIN markers ON seq = marker_seq
