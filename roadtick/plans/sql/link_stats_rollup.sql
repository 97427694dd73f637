SELECT CASE WHEN link IS NULL AND minute IS NULL THEN 'network' WHEN link IS NULL THEN 'minute'
            WHEN minute IS NULL THEN 'link' ELSE 'link_minute' END AS level,
       link, minute, sum(vcount)::BIGINT AS sum_count, sum(speed_sum) / sum(speed_n) AS avg_speed
FROM partials
GROUP BY CUBE (link, minute)
HAVING count(*) > 0
