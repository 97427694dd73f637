SELECT link, time, count(*) AS n_partials, sum(vcount)::BIGINT AS vcount, sum(speed_sum) / sum(speed_n) AS vspeed,
       sum(speed_sum) AS speed_sum, coalesce(sum(speed_n), 0)::BIGINT AS speed_n
FROM partials
GROUP BY link, time
