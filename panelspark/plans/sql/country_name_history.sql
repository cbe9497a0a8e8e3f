SELECT countryiso3code AS pays_code, struct_extract(country, 'value') AS pays_nom,
       min(inserted_at) AS first_at, max(inserted_at) AS last_at, CAST(count(*) AS BIGINT) AS rows
FROM raw_observations WHERE countryiso3code IS NOT NULL AND countryiso3code <> ''
GROUP BY countryiso3code, struct_extract(country, 'value')
