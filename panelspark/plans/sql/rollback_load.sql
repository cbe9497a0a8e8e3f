WITH faulty AS (
    SELECT max(inserted_at) AS load FROM raw_observations WHERE inserted_at <= TIMESTAMPTZ '2024-06-30 23:59:59+00'
), both_logs AS (
    SELECT TRUE AS with_load, r.* FROM raw_observations r
    UNION ALL
    SELECT FALSE, r.* FROM raw_observations r, faulty WHERE r.inserted_at <> faulty.load
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY with_load, countryiso3code, "date", struct_extract(indicator, 'id')
        ORDER BY inserted_at DESC, row_hash DESC) AS rn
    FROM both_logs
), stg AS (
    SELECT with_load, countryiso3code AS pays_code, CAST("date" AS BIGINT) AS annee,
           struct_extract(indicator, 'id') AS indicateur_code, struct_extract(country, 'value') AS pays_nom,
           struct_extract(indicator, 'value') AS indicateur_nom, "value" AS valeur
    FROM ranked
    WHERE rn = 1 AND countryiso3code IS NOT NULL AND countryiso3code <> '' AND "date" IS NOT NULL
), a AS (SELECT * FROM stg WHERE with_load), b AS (SELECT * FROM stg WHERE NOT with_load)
SELECT a.pays_code, a.annee, a.indicateur_code, CASE WHEN b.pays_code IS NULL THEN 'removed' ELSE 'restored' END AS change,
       a.valeur AS faulty_value, b.valeur AS restored_value
FROM a LEFT JOIN b ON a.pays_code = b.pays_code AND a.annee = b.annee
    AND a.indicateur_code IS NOT DISTINCT FROM b.indicateur_code
WHERE b.pays_code IS NULL OR a.pays_nom IS DISTINCT FROM b.pays_nom
    OR a.indicateur_nom IS DISTINCT FROM b.indicateur_nom OR a.valeur IS DISTINCT FROM b.valeur
