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
), near AS (
    SELECT *, lag(valeur) OVER series AS previous_value, lead(valeur) OVER series AS next_value
    FROM stg WHERE isfinite(valeur)
    WINDOW series AS (PARTITION BY pays_code, indicateur_code ORDER BY annee)
), steps AS (
    SELECT *, median(abs(valeur - previous_value)) OVER (PARTITION BY pays_code, indicateur_code) AS typical_step,
           greatest(0, valeur - greatest(previous_value, next_value), least(previous_value, next_value) - valeur) AS distance
    FROM near
)
SELECT pays_code, annee, indicateur_code, valeur, previous_value, next_value, typical_step, distance
FROM steps
WHERE previous_value IS NOT NULL AND next_value IS NOT NULL AND distance > 10 * typical_step
