SELECT * FROM period_observations
