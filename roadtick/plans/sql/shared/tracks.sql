-- The first stored observation per vehicle and time.
SELECT * FROM observations
QUALIFY seq = min(seq) OVER (PARTITION BY name, time)
