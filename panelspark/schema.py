"""Declared schemas of the stored tables.

The raw log is read with an explicit schema rather than an inferred one, so a
file written with other types is rejected instead of silently changing the
meaning of downstream models.
"""

from __future__ import annotations

from pyspark.sql import types as T

CODE_NAME = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("value", T.StringType())]
)

# The eight fields of one record as the statistics service sends it.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("indicator", CODE_NAME),
        T.StructField("country", CODE_NAME),
        T.StructField("countryiso3code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("obs_status", T.StringType()),
        T.StructField("decimal", T.LongType()),
    ]
)
RECORD_FIELDS = [f.name for f in RECORD_SCHEMA.fields]

# The raw log: one row per appended version of a record, plus two audit columns.
RAW_SCHEMA = T.StructType(
    RECORD_SCHEMA.fields
    + [
        T.StructField("row_hash", T.StringType()),
        T.StructField("inserted_at", T.TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Saved responses of one fetch run: one row per requested page.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("page", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("series_code", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("source_note", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("indicator_code", T.StringType()),
        T.StructField("categorie", T.StringType()),
    ]
)

# Long table of latest observations (the staging model).
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("pays_code", T.StringType()),
        T.StructField("pays_nom", T.StringType()),
        T.StructField("annee", T.LongType()),
        T.StructField("indicateur_code", T.StringType()),
        T.StructField("indicateur_nom", T.StringType()),
        T.StructField("valeur", T.DoubleType()),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
STAGING_KEY = ["pays_code", "annee", "indicateur_code"]

# Identity of one observation inside the raw log.
RAW_KEY = ["countryiso3code", "date", "indicator.id"]
