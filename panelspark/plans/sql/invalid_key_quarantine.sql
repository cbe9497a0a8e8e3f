SELECT *, CASE WHEN countryiso3code IS NULL THEN 'null_code' WHEN countryiso3code = '' THEN 'empty_code' ELSE 'null_date' END AS reason
FROM raw_observations WHERE countryiso3code IS NULL OR countryiso3code = '' OR "date" IS NULL
