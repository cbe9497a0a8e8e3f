"""Sinks: append to the raw log, overwrite marts, publish views and versioned
folders that readers switch to atomically.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.operators.clean import latest_per_key
from panelspark.sources import paths

PART = "part"
_VERSION_PREFIX = "_v"
_PUBLISHED_SUFFIX = ".published"


def append(df: DataFrame, location: str) -> int:
    """Append rows to a Parquet table, creating it if missing.

    An empty frame writes nothing, so no empty files pile up. Returns the
    number of rows written; the caller should pass a materialised frame (for
    example one read back from a checkpoint) so that the count and the write
    see the same rows.
    """
    n = df.count()
    if n:
        df.write.mode("append").parquet(location)
    return n


def overwrite(df: DataFrame, location: str, partition_by: list[str] | None = None) -> None:
    """Replace a Parquet table in full."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)


def as_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a frame as a temporary view, the way the staging and wide models
    are exposed to SQL users."""
    df.createOrReplaceTempView(name)
    return df


def new_version_id() -> str:
    """Version ids sort in time order: UTC timestamp, then a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def version_location(root: str, version: str) -> str:
    return paths.join(root, _VERSION_PREFIX + version)


def make_current(spark: SparkSession, root: str, version: str) -> None:
    """Switch readers to a fully written version by creating its marker file.

    Readers pick the greatest published version, so they see either the old
    folder or the new one, never a mix of both. A version may hold several
    tables, which then change together.
    """
    paths.touch(spark, version_location(root, version) + _PUBLISHED_SUFFIX)


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write a new version of the table and make it current."""
    version = new_version_id()
    overwrite(df, version_location(root, version), partition_by)
    make_current(df.sparkSession, root, version)
    return version


def current_location(spark: SparkSession, root: str) -> str | None:
    names = paths.list_names(spark, root)
    published = sorted(
        n[len(_VERSION_PREFIX): -len(_PUBLISHED_SUFFIX)]
        for n in names
        if n.startswith(_VERSION_PREFIX) and n.endswith(_PUBLISHED_SUFFIX)
    )
    if not published:
        return None
    return paths.join(root, _VERSION_PREFIX + published[-1])


def read_current(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Read the current published version: of a table, or of one of the tables
    that a warehouse publishes together."""
    location = current_location(spark, root)
    if location is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(paths.join(location, table) if table else location)


def bucket_of(keys: list[str], buckets: int) -> Column:
    """Hash bucket of a key; a table stored by bucket is read only where needed."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def write_part(df: DataFrame, location: str, part: int, partition_by: list[str] | None = None) -> None:
    """Add the rows of one batch to a table made of parts.

    Files of other batches are never touched. A part that is already complete
    stays as it is; one cut short by a stop gets its rows again, so readers that
    keep the newest row of each key see every row once.
    """
    folder = paths.join(location, f"{PART}={part}")
    if paths.exists(df.sparkSession, paths.join(folder, "_SUCCESS")):
        return
    # Fingerprints are hexadecimal text, which zstd halves and the default keeps.
    writer = df.write.mode("append").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def read_parts(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """All parts of a table, with the number of each row's batch in ``part``.
    With a schema, a table that has no part yet is empty."""
    if schema is None:
        return spark.read.parquet(location)
    schema = T.StructType([*schema.fields, T.StructField(PART, T.LongType())])
    if not paths.exists(spark, location):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(location)


def newest_rows(parts: DataFrame, keys: list[str], order_by: list[str] | None = None) -> DataFrame:
    """The current table: per key the row with the greatest ``order_by``, by
    default that of the latest batch."""
    return latest_per_key(parts, keys, order_by or [PART]).drop(PART)


def current_rows(parts: DataFrame, keys: list[str]) -> DataFrame:
    """The current rows of a table whose parts may also remove keys: rows with
    ``removed`` set end a key until a later part brings it back."""
    return newest_rows(parts, keys).where("NOT removed").drop("removed")


def fold_parts(spark: SparkSession, location: str, folded: str, keys: list[str],
               order_by: list[str] | None = None) -> None:
    """Write the current rows as one part of a new table at ``folded``, numbered
    like the latest batch, so the next batches can go on from there."""
    parts = read_parts(spark, location)
    latest = parts.agg(F.max(PART)).first()[0]
    write_part(newest_rows(parts, keys, order_by), folded, latest)
