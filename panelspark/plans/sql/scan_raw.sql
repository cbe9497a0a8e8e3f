SELECT * FROM raw_observations
