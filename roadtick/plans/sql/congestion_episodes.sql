WITH congested AS (
    SELECT link, minute, sum(vcount) AS n, sum(speed_sum) / sum(speed_n) AS speed
    FROM partials JOIN road_links USING (link)
    GROUP BY link, minute, free_flow_speed
    HAVING speed < free_flow_speed / 4
)
SELECT link, min(minute) AS start_minute, max(minute) AS end_minute, sum(n)::BIGINT AS sum_count,
       min(speed) AS worst_speed
FROM (SELECT *, minute - row_number() OVER (PARTITION BY link ORDER BY minute) AS episode FROM congested)
GROUP BY link, episode
