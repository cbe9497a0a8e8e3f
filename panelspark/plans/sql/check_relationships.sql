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
), dim_indicateur AS (
    SELECT md5(d.code) AS indicateur_id, d.code AS indicator_code, d.name AS indicator_name,
           coalesce(c.categorie, 'non_classe') AS categorie
    FROM (SELECT indicateur_code AS code, max(indicateur_nom) AS name FROM stg
          WHERE indicateur_code IS NOT NULL GROUP BY indicateur_code) d
    LEFT JOIN indicator_categories c ON c.indicator_code = d.code
), fact AS (
    SELECT md5(pays_code) AS pays_id, md5(CAST(annee AS VARCHAR)) AS annee_id, md5(indicateur_code) AS indicateur_id, valeur
    FROM stg WHERE valeur IS NOT NULL
)
SELECT f.*, 'pays_id' AS column_name FROM fact f
WHERE f.pays_id IS NOT NULL AND f.pays_id NOT IN (SELECT md5(pays_code) FROM stg WHERE pays_code IS NOT NULL)
UNION ALL
SELECT f.*, 'annee_id' FROM fact f
WHERE f.annee_id IS NOT NULL AND f.annee_id NOT IN (SELECT md5(CAST(annee AS VARCHAR)) FROM stg WHERE annee IS NOT NULL)
UNION ALL
SELECT f.*, 'indicateur_id' FROM fact f
WHERE f.indicateur_id IS NOT NULL AND f.indicateur_id NOT IN (SELECT indicateur_id FROM dim_indicateur)
