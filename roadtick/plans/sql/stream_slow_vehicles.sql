WITH timed AS (
    SELECT seq, name, link, (epoch(time) - epoch(TIMESTAMPTZ '2024-06-21 16:20:00+00'))::BIGINT AS elapsed, speed
    FROM reported
), stats AS (
    SELECT DISTINCT * FROM stored_link_stats WHERE isfinite(speed_sum) AND speed_n > 0
)
SELECT seq, name, timed.link, elapsed, speed, sum(speed_sum) / sum(speed_n) AS link_speed
FROM timed JOIN stats ON stats.link = timed.link AND stats.time BETWEEN elapsed - 30 AND elapsed
GROUP BY ALL
HAVING speed >= 0 AND speed < link_speed / 2
