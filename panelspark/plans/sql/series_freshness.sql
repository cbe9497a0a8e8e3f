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
SELECT c.series_code, c.active,
       CAST((SELECT count(*) FROM raw_observations r WHERE struct_extract(r.indicator, 'id') = c.series_code) AS BIGINT) AS raw_rows,
       (SELECT max(inserted_at) FROM raw_observations r WHERE struct_extract(r.indicator, 'id') = c.series_code) AS last_loaded_at,
       CAST((SELECT count(*) FROM api_pages p WHERE p.series = c.series_code) AS BIGINT) AS fetched_pages,
       c.series_code IN (SELECT series FROM failed) AS fetch_failed
FROM series_catalog c
