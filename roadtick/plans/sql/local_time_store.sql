SELECT seq, name, link, time, (time AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS local_time FROM observations
