SELECT row_hash, inserted_at, first_at, rows FROM (
    SELECT row_hash, inserted_at, CAST(count(*) AS BIGINT) AS rows,
           min(min(inserted_at)) OVER (PARTITION BY row_hash) AS first_at
    FROM raw_observations GROUP BY row_hash, inserted_at)
WHERE inserted_at > first_at
