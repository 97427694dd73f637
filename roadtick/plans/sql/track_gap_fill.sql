WITH gaps AS (
    SELECT *, (epoch(lead(time) OVER along) - epoch(time))::BIGINT AS gap,
           lead(position) OVER along AS next_position, lead(speed) OVER along AS next_speed
    FROM tracks
    WINDOW along AS (PARTITION BY name ORDER BY time)
    QUALIFY lead(link) OVER along = link AND gap <= 60
)
SELECT name, time, link, position, speed, false AS filled FROM tracks
UNION ALL
SELECT name, time + to_seconds(ahead), link, position + (next_position - position) * ahead / gap,
       speed + (next_speed - speed) * ahead / gap, true
FROM (SELECT *, unnest(range(5, gap, 5)) AS ahead FROM gaps)
