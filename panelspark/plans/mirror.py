"""Keep a stored table of latest observations fully in line with the service.

The ingest only adds records that it never held, so it misses values that went back
to an earlier one and observations that the service withdrew. A mirror applies the
difference between a fetch and the stored table instead: each run adds the rows that
changed and marks for the keys that went, and never rewrites the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.plans.analysis import keyed_records, load_delta
from panelspark.schema import RECORD_FIELDS, STAGING_KEY, STAGING_SCHEMA
from panelspark.session import materialize
from panelspark.sources import pages as page_ops
from panelspark.sources import paths, sinks

_ENTRY = T.StructType([*[STAGING_SCHEMA[name] for name in [*STAGING_KEY, "valeur"]], T.StructField("removed", T.BooleanType())])


def start_mirror(stg: DataFrame, folder: str) -> None:
    """Fill the mirror with the latest observations, as run 0."""
    sinks.write_part(stg.select(*STAGING_KEY, "valeur", F.lit(False).alias("removed")), paths.join(folder, "observations"), 0)


def read_mirror(spark: SparkSession, folder: str, before_run: int | None = None) -> DataFrame:
    """The mirrored observations: key and value."""
    entries = sinks.read_parts(spark, paths.join(folder, "observations"), _ENTRY)
    if before_run is not None:
        entries = entries.where(F.col(sinks.PART) < before_run)
    return sinks.current_rows(entries, STAGING_KEY)


def complete_series(pages: DataFrame) -> DataFrame:
    """Series that sent as many records as announced; only they prove an absence."""
    return page_ops.reconcile_counts(pages).where("NOT failed AND announced_total IS NOT NULL AND NOT mismatch").select("series")


def apply_fetch(pages: DataFrame, folder: str, run: int) -> None:
    """Bring the mirror in line with a fetch, as run ``run`` (1, 2, ...).

    New keys and other values, NULL among them, are taken over. Keys that a complete
    series no longer holds are removed and kept with their last value in the table
    ``removed``. Keys fetched with more than one value stay as they are; their records
    go to ``conflicts``. The same fetch applied again changes nothing, and a run that
    was cut short can be run again.
    """
    spark = pages.sparkSession
    surviving = materialize(page_ops.drop_failed_series(pages))
    records = materialize(page_ops.explode_records(surviving, keep_position=False))
    delta = materialize(load_delta(records, surviving, read_mirror(spark, folder, before_run=run)))
    applied = delta.where(F.col("status").isin("new", "changed")).select(
        *STAGING_KEY, F.col("new_value").alias("valeur"), F.lit(False).alias("removed"))
    gone = (delta.where("status = 'missing'")
            .join(complete_series(pages), F.col("indicateur_code") == F.col("series"), "left_semi")
            .select(*STAGING_KEY, F.col("old_value").alias("valeur"), F.lit(True).alias("removed")))

    disputed = delta.where("status = 'conflict'").alias("d")
    fetched = keyed_records(records).alias("f")
    same_key = reduce(lambda a, b: a & b, [F.col(f"f.{k}").eqNullSafe(F.col(f"d.{k}")) for k in STAGING_KEY])
    sinks.write_part(fetched.join(disputed, same_key, "left_semi").select(*RECORD_FIELDS), paths.join(folder, "conflicts"), run)
    sinks.write_part(gone.drop("removed"), paths.join(folder, "removed"), run)
    # Last, because it decides what a repeated run would find changed.
    sinks.write_part(applied.unionByName(gone), paths.join(folder, "observations"), run)
