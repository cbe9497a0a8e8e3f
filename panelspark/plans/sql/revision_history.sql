SELECT countryiso3code AS pays_code, CAST("date" AS BIGINT) AS annee, struct_extract(indicator, 'id') AS indicateur_code,
       CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT inserted_at) AS BIGINT) AS loads,
       min(inserted_at) AS first_at, max(inserted_at) AS last_at,
       CAST(count(DISTINCT "value") AS BIGINT) AS distinct_values, bool_or("value" IS NULL) AS has_null
FROM raw_observations WHERE countryiso3code IS NOT NULL AND countryiso3code <> '' AND "date" IS NOT NULL
GROUP BY 1, 2, 3
