SELECT DISTINCT row_hash FROM (
    SELECT row_hash FROM raw_observations ORDER BY inserted_at DESC, row_hash ASC LIMIT 300000)
