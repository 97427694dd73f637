SELECT * EXCLUDE (broker_time), count(*) OVER (PARTITION BY name) AS n_positions
FROM reported
QUALIFY row_number() OVER (PARTITION BY name ORDER BY time DESC, seq DESC) = 1
