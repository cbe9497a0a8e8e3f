SELECT time_bucket(INTERVAL 1 DAY, inserted_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE "value" IS NULL) AS BIGINT) AS null_value_count
FROM raw_observations GROUP BY 1
