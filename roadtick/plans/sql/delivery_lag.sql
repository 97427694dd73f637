WITH arrivals AS (
    SELECT broker_time, (epoch_us(broker_time) - epoch_us(time)) / 1e6 AS seconds,
           time < max(time) OVER (PARTITION BY name ORDER BY seq) AS out_of_order
    FROM reported
)
SELECT to_timestamp(floor(epoch(broker_time) / 60) * 60) AS minute, count(*) AS n_positions,
       avg(seconds) AS avg_lag, max(seconds) AS max_lag,
       count(*) FILTER (seconds > 5) AS n_late, count(*) FILTER (out_of_order) AS n_out_of_order
FROM arrivals
GROUP BY ALL
