WITH k AS (
    SELECT countryiso3code, "date", struct_extract(indicator, 'id') AS ind, inserted_at, "value",
           min(inserted_at) OVER (PARTITION BY countryiso3code, "date", struct_extract(indicator, 'id')) AS first_at
    FROM raw_observations
)
SELECT inserted_at, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (countryiso3code, "date", ind)) AS BIGINT) AS key_count,
       CAST(count(DISTINCT CASE WHEN inserted_at = first_at THEN (countryiso3code, "date", ind) END) AS BIGINT) AS new_key_count,
       CAST(count(*) FILTER (WHERE "value" IS NULL) AS BIGINT) AS null_value_count
FROM k GROUP BY inserted_at
