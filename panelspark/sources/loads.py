"""The raw log stored by load, so that one load or a past state is read alone.

Every load time is a partition. A load can be taken out again: a marker beside the
partitions hides it from readers, and no other file is touched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.schema import RAW_COLUMNS, RAW_SCHEMA
from panelspark.sources import paths

#: Load time in microseconds since 1970, UTC.
LOAD = "load"
_WITHDRAWN = "_withdrawn-"


def append_loads(raw: DataFrame, location: str) -> None:
    """Append raw rows to the log; large loads are written by several tasks."""
    by_load = raw.select(*RAW_COLUMNS, F.unix_micros("inserted_at").alias(LOAD))
    by_load.hint("rebalance", LOAD).write.mode("append").partitionBy(LOAD).parquet(location)


def withdrawn_loads(spark: SparkSession, location: str) -> list[int]:
    names = paths.list_names(spark, location)
    return sorted(int(name[len(_WITHDRAWN):]) for name in names if name.startswith(_WITHDRAWN))


def withdraw_load(spark: SparkSession, location: str, load: int) -> None:
    """Hide a load from readers. Its partition stays."""
    paths.touch(spark, paths.join(location, f"{_WITHDRAWN}{load}"))


def read_loads(spark: SparkSession, location: str, until: datetime | None = None, load: int | None = None) -> DataFrame:
    """Raw rows with their ``load``: all of them, those loaded up to a moment, or those
    of one load. Only the partitions asked for are listed and read."""
    rows = spark.read.schema(T.StructType([*RAW_SCHEMA.fields, T.StructField(LOAD, T.LongType())])).parquet(location)
    hidden = withdrawn_loads(spark, location)
    if hidden:
        rows = rows.where(~F.col(LOAD).isin(hidden))
    if until is not None:
        rows = rows.where(F.col(LOAD) <= round(until.timestamp() * 1_000_000))
    if load is not None:
        rows = rows.where(F.col(LOAD) == load)
    return rows
