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
SELECT 'country' AS kind, pays_code AS code, CAST(count(DISTINCT pays_nom) AS BIGINT) AS name_count, max(pays_nom) AS chosen_name
FROM stg WHERE pays_nom IS NOT NULL GROUP BY pays_code HAVING count(DISTINCT pays_nom) > 1
UNION ALL
SELECT 'indicator', indicateur_code, CAST(count(DISTINCT indicateur_nom) AS BIGINT), max(indicateur_nom)
FROM stg WHERE indicateur_nom IS NOT NULL GROUP BY indicateur_code HAVING count(DISTINCT indicateur_nom) > 1
