WITH snap_ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY countryiso3code, "date", struct_extract(indicator, 'id')
        ORDER BY inserted_at DESC, row_hash DESC) AS rn
    FROM raw_observations WHERE inserted_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
), snap AS (
    SELECT countryiso3code AS pays_code,
           struct_extract(country, 'value') AS pays_nom,
           CAST("date" AS BIGINT) AS annee,
           struct_extract(indicator, 'id') AS indicateur_code,
           struct_extract(indicator, 'value') AS indicateur_nom,
           "value" AS valeur
    FROM snap_ranked
    WHERE rn = 1 AND countryiso3code IS NOT NULL AND countryiso3code <> '' AND "date" IS NOT NULL
), ranked AS (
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
SELECT b.pays_code, b.annee, b.indicateur_code,
       CASE WHEN a.pays_code IS NULL THEN 'new' ELSE 'changed' END AS change,
       a.valeur AS old_value, b.valeur AS new_value
FROM stg b LEFT JOIN snap a USING (pays_code, annee, indicateur_code)
WHERE a.pays_code IS NULL OR b.pays_nom IS DISTINCT FROM a.pays_nom
   OR b.indicateur_nom IS DISTINCT FROM a.indicateur_nom OR b.valeur IS DISTINCT FROM a.valeur
