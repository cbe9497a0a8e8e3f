SELECT row_hash, min(inserted_at) AS first_at, CAST(count(*) AS BIGINT) AS copies
FROM raw_observations GROUP BY row_hash
