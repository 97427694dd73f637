WITH counts AS (
    SELECT to_timestamp(floor(epoch(time) / 300) * 300) AS period_start, link, count(DISTINCT name) AS n_vehicles
    FROM observations GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY period_start ORDER BY n_vehicles DESC) AS busy_rank
FROM counts
QUALIFY busy_rank <= 10
