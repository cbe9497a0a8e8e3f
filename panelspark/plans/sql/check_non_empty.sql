WITH checked AS (
    SELECT *, CASE
        WHEN status IS NULL THEN 'transport'
        WHEN status <> 200 THEN 'http_status'
        WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
        WHEN json_type(body) <> 'ARRAY' OR json_array_length(body) < 2
             OR json_type(body, '$[0]') IS DISTINCT FROM 'OBJECT'
             OR NOT json_exists(body, '$[0].total')
             OR json_type(body, '$[1]') IS DISTINCT FROM 'ARRAY' THEN 'wrong_shape'
        END AS error
    FROM api_pages
), failed AS (SELECT DISTINCT series FROM checked WHERE error IS NOT NULL)
SELECT CAST(count(DISTINCT CASE WHEN n > 0 THEN series END) AS BIGINT) AS series_with_records,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS records
FROM (SELECT series, json_array_length(body, '$[1]') AS n FROM checked
      WHERE error IS NULL AND series NOT IN (SELECT series FROM failed))
