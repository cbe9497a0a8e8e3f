WITH keyed AS (
    SELECT countryiso3code AS pays_code, CAST("date" AS BIGINT) AS annee,
           struct_extract(indicator, 'id') AS indicateur_code, "value", row_hash, inserted_at
    FROM raw_observations
    WHERE countryiso3code IS NOT NULL AND countryiso3code <> '' AND "date" IS NOT NULL
), per_load AS (
    SELECT pays_code, annee, indicateur_code, inserted_at, "value" FROM (
        SELECT *, row_number() OVER (PARTITION BY pays_code, annee, indicateur_code, inserted_at
                                     ORDER BY row_hash DESC) AS rn FROM keyed) WHERE rn = 1
), changes AS (
    SELECT pays_code, annee, indicateur_code, inserted_at AS changed_at, old_value, "value" AS new_value,
           "value" - old_value AS abs_change,
           CASE WHEN old_value = 0 THEN NULL ELSE ("value" - old_value) / old_value * 100 END AS rel_change_pct
    FROM (SELECT *, lag("value") OVER w AS old_value, row_number() OVER w AS n
          FROM per_load WINDOW w AS (PARTITION BY pays_code, annee, indicateur_code ORDER BY inserted_at))
    WHERE n > 1 AND "value" IS DISTINCT FROM old_value
)
SELECT * FROM changes
