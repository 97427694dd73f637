WITH seconds AS (
    SELECT link, time, sum(vcount)::BIGINT AS n
    FROM stored_link_stats WHERE time BETWEEN 200 AND 500 AND link <> 'null' GROUP BY ALL
)
SELECT link, sum(n)::BIGINT AS sum_count, count(*) AS n_seconds, max(n) AS peak_count,
       first(time ORDER BY n DESC, time) AS peak_time
FROM seconds
GROUP BY link
