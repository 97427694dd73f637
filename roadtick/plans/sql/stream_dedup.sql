SELECT * EXCLUDE (broker_time) FROM reported QUALIFY seq = min(seq) OVER (PARTITION BY name, time)
