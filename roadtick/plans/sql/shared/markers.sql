-- The start markers on the topic.
SELECT seq AS marker_seq, time AS run_start FROM decoded WHERE name = 'null' AND time IS NOT NULL
