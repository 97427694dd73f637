SELECT link, sum(vcount)::BIGINT AS sum_count, sum(speed_sum) / sum(speed_n) AS avg_speed, max(time) AS last_time,
       sum(vcount) = min(sum(vcount)) OVER () AS is_least_busy
FROM partials
GROUP BY link
