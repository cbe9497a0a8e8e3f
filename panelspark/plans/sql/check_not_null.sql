WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY countryiso3code, "date", struct_extract(indicator, 'id')
        ORDER BY inserted_at DESC, row_hash DESC) AS rn
    FROM raw_observations
), stg AS (
    SELECT countryiso3code AS pays_code,
           struct_extract(country, 'value') AS pays_nom,
           CAST("date" AS BIGINT) AS annee,
           struct_extract(indicator, 'id') AS indicateur_code,
           struct_extract(indicator, 'value') AS indicateur_nom,
           "value" AS valeur
    FROM ranked
    WHERE rn = 1 AND countryiso3code IS NOT NULL AND countryiso3code <> '' AND "date" IS NOT NULL
)
SELECT * FROM stg WHERE pays_code IS NULL OR annee IS NULL OR indicateur_code IS NULL
