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
)
SELECT categorie, CAST(count(*) AS BIGINT) AS row_count FROM dim_indicateur
WHERE categorie IS NOT NULL
  AND categorie NOT IN ('economie', 'demographie', 'sante', 'education', 'environnement', 'non_classe')
GROUP BY categorie
