WITH timed AS (
    SELECT *, to_timestamp(floor(epoch(time) / 60) * 60) AS minute FROM observations
), entries AS (
    SELECT minute, 'least_busy' AS question, link AS winner, count(*)::DOUBLE AS value, -1 AS direction
    FROM timed GROUP BY minute, link
    UNION ALL
    SELECT minute, 'fastest', link, avg(speed), 1 FROM timed GROUP BY minute, link
    UNION ALL
    SELECT minute, 'longest_route', name,
           if(count(*) = 1, 0,
              (count(DISTINCT link) - 1) * 500 + last(position ORDER BY time, seq) - first(position ORDER BY time, seq)
           ), 1
    FROM timed GROUP BY minute, name
)
SELECT minute, question, winner, value
FROM entries
QUALIFY direction * value = max(direction * value) OVER (PARTITION BY minute, question)
