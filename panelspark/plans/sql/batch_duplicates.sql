SELECT row_hash, inserted_at, CAST(count(*) AS BIGINT) AS copies FROM raw_observations
GROUP BY indicator, country, countryiso3code, "date", "value", unit, obs_status, "decimal", row_hash, inserted_at HAVING count(*) > 1
