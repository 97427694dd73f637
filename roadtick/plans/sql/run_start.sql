SELECT marker_seq, run_start FROM markers ORDER BY marker_seq LIMIT 1
