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
SELECT series, failed, valid_pages, records_received, announced_total,
       (NOT failed AND announced_total IS NOT NULL AND announced_total <> records_received) AS mismatch
FROM (
    SELECT series,
           bool_or(error IS NOT NULL) AS failed,
           CAST(count(*) FILTER (WHERE error IS NULL) AS BIGINT) AS valid_pages,
           CAST(coalesce(sum(CASE WHEN error IS NULL THEN json_array_length(body, '$[1]') END), 0) AS BIGINT) AS records_received,
           arg_min(CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(body, '$[0].total') AS BIGINT) END,
                   CASE WHEN error IS NULL AND TRY_CAST(json_extract_string(body, '$[0].total') AS BIGINT) IS NOT NULL THEN struct_pack(p := page, f := fetched_at, t := -TRY_CAST(json_extract_string(body, '$[0].total') AS BIGINT)) END) AS announced_total
    FROM checked GROUP BY series)
