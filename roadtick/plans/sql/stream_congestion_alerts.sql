WITH minutes AS (
    SELECT link, to_timestamp(floor(epoch(time) / 60) * 60) AS minute, avg(speed) AS avg_speed
    FROM reported GROUP BY ALL
), judged AS (
    SELECT link, minute,
           CASE WHEN round(avg_speed, 6) < round(free_flow_speed / 4, 6) THEN 'raised'
                WHEN round(avg_speed, 6) >= round(free_flow_speed / 2, 6) THEN 'cleared' END AS event,
           avg_speed
    FROM minutes JOIN road_links USING (link)
)
SELECT * FROM judged
WHERE event IS NOT NULL
QUALIFY event <> lag(event, 1, 'cleared') OVER (PARTITION BY link ORDER BY minute)
