-- The run's link statistics without retried copies; unusable speeds are null.
SELECT link, time, time // 60 AS minute, vcount,
       CASE WHEN isfinite(speed_sum) AND speed_n > 0 THEN speed_sum END AS speed_sum,
       CASE WHEN isfinite(speed_sum) AND speed_n > 0 THEN speed_n END AS speed_n
FROM (SELECT DISTINCT * FROM stored_link_stats)
WHERE time >= 0 AND link <> 'null'
