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
), codes AS (
    SELECT indicateur_code AS code FROM stg WHERE indicateur_code IS NOT NULL
    UNION SELECT indicator_code FROM indicator_categories WHERE indicator_code IS NOT NULL
)
SELECT c.code,
       EXISTS (SELECT 1 FROM stg s WHERE s.indicateur_code = c.code) AS in_data,
       (SELECT CAST(count(*) AS BIGINT) FROM indicator_categories l WHERE l.indicator_code = c.code) AS lookup_rows,
       (SELECT CAST(count(DISTINCT categorie) AS BIGINT) FROM indicator_categories l WHERE l.indicator_code = c.code) AS categories
FROM codes c
