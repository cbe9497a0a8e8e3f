SELECT indicator, country, countryiso3code, "date", "value", unit, obs_status, "decimal", row_hash, inserted_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY indicator, country, countryiso3code, "date", "value", unit, obs_status, "decimal"
        ORDER BY inserted_at DESC, row_hash DESC) AS rn
    FROM raw_observations) WHERE rn = 1
