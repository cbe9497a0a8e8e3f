"""Typed readers for the stored tables.

The raw log is always read with its declared schema (never inferred), and the
stored files are checked against it first, so a file whose columns have other
types fails loudly instead of turning values into NULLs downstream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.schema import (
    CATALOG_SCHEMA,
    CATEGORY_SCHEMA,
    PAGE_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    RECORD_SCHEMA,
)
from panelspark.sources import paths, sinks

#: The stored lookup of indicator categories.
SEED_TABLE = "categories_indicateurs"


class SchemaMismatch(ValueError):
    """A stored file declares a column with a type other than the declared one."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return paths.join(folder, f"{name}.parquet")


def _type_conflicts(declared: T.StructType, stored: T.StructType, prefix: str = "") -> list[str]:
    """Columns present in both schemas whose types differ (nullability ignored)."""
    stored_by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_by_name:
            continue
        have, want = stored_by_name[field.name], field.dataType
        name = prefix + field.name
        if isinstance(want, T.StructType) and isinstance(have, T.StructType):
            problems += _type_conflicts(want, have, name + ".")
        elif have != want:
            problems.append(f"{name}: stored {have.simpleString()}, declared {want.simpleString()}")
    return problems


def check_stored_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when any stored file of ``path`` has a column of another type.

    Footers of every file are merged, so one odd file among many is found.
    """
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    problems = _type_conflicts(declared, stored)
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_typed(spark: SparkSession, schema: T.StructType, *locations: str, check: bool = True,
               target: str | None = None) -> DataFrame:
    """Read Parquet with a declared schema. The locations must exist; only
    ``target``, to which loads are still to be appended, may be absent."""
    present = [*locations, *([target] if target and paths.exists(spark, target) else [])]
    if not present:
        return spark.createDataFrame([], schema)
    if check:
        for p in present:
            check_stored_schema(spark, p, schema)
    return spark.read.schema(schema).parquet(*present)


def read_raw(spark: SparkSession, *locations: str, check: bool = True, target: str | None = None) -> DataFrame:
    """The raw log, possibly spread over several locations (a base snapshot plus
    appended loads), with the declared raw schema and column order."""
    return read_typed(spark, RAW_SCHEMA, *locations, check=check, target=target).select(*RAW_COLUMNS)


def read_pages(spark: SparkSession, location: str, check: bool = True) -> DataFrame:
    """Saved responses. Their JSON may repeat a key, which is valid."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return read_typed(spark, PAGE_SCHEMA, location, check=check)


def read_catalog(spark: SparkSession, location: str, check: bool = True) -> DataFrame:
    return read_typed(spark, CATALOG_SCHEMA, location, check=check)


def read_categories(spark: SparkSession, location: str, check: bool = True) -> DataFrame:
    return read_typed(spark, CATEGORY_SCHEMA, location, check=check)


def read_seed_csv(spark: SparkSession, location: str, schema: T.StructType = CATEGORY_SCHEMA) -> DataFrame:
    """A hand-edited lookup kept as CSV in UTF-8 with a header line.

    Every field comes back as written: white space, quotes (doubled inside a quoted
    field), backslashes and line breaks included. An empty field without quotes is
    NULL, a quoted one the empty string. A header or row that doesn't fit the schema
    fails the read.
    """
    return spark.read.csv(
        location, schema=schema, header=True, enforceSchema=False, mode="FAILFAST", multiLine=True, escape='"',
        # Stands for NULL while reading, so that the empty string doesn't.
        nullValue=uuid.uuid4().hex, emptyValue="",
    )


def load_seed(spark: SparkSession, csv: str, warehouse: str, schema: T.StructType = CATEGORY_SCHEMA) -> DataFrame:
    """Replace the stored lookup of a warehouse by the rows of a CSV file. Readers see
    the old rows until all new ones are written; a file that can't be read changes
    nothing."""
    root = paths.join(warehouse, SEED_TABLE)
    sinks.publish(read_seed_csv(spark, csv, schema), root)
    return read_seed(spark, warehouse, schema)


def read_seed(spark: SparkSession, warehouse: str, schema: T.StructType = CATEGORY_SCHEMA) -> DataFrame:
    """The stored lookup, for the models that join it."""
    location = sinks.current_location(spark, paths.join(warehouse, SEED_TABLE))
    if location is None:
        raise FileNotFoundError(f"no lookup was loaded into {warehouse}")
    return read_typed(spark, schema, location, check=False)


def read_json_records(spark: SparkSession, location: str, sampling_ratio: float = 1.0) -> DataFrame:
    """JSON-lines records with a schema inferred from the data."""
    return spark.read.option("samplingRatio", sampling_ratio).json(location)


def conform_records(df: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Cast inferred record columns to the stored record schema.

    Struct columns are rebuilt field by field, so a missing nested field becomes
    NULL and an extra one is dropped; a missing column becomes a typed NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}

    def conform(col, have, want):
        if isinstance(want, T.StructType):
            if not isinstance(have, T.StructType):
                return F.lit(None).cast(want)
            inner = {f.name: f.dataType for f in have.fields}
            parts = [
                (conform(col.getField(f.name), inner[f.name], f.dataType) if f.name in inner
                 else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in want.fields
            ]
            return F.when(col.isNull(), F.lit(None)).otherwise(F.struct(*parts))
        return col.cast(want)

    return df.select(
        *[
            (conform(F.col(f"`{f.name}`"), present[f.name], f.dataType) if f.name in present
             else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
