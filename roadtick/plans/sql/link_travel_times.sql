WITH complete AS (
    SELECT link, epoch(lead(time) OVER along) - epoch(time) AS seconds
    FROM visits
    WINDOW along AS (PARTITION BY name, track ORDER BY time)
    QUALIFY row_number() OVER along > 1 AND seconds IS NOT NULL
)
SELECT link, count(*) AS n_visits, avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS median_seconds,
       quantile_cont(seconds, 0.95) AS p95_seconds
FROM complete
GROUP BY link
