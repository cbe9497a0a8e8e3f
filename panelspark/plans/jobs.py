"""Whole runs: rebuild and publish every model with its checks, and keep a
stored staging table current by merging new batches into it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import catalog
from panelspark.operators import clean
from panelspark.operators.quality import CheckFailed, evaluate, require_passed
from panelspark.plans import ingest, models
from panelspark.schema import STAGING_COLUMNS, STAGING_KEY
from panelspark.session import materialize
from panelspark.sources import paths, sinks
from panelspark.sources.tables import read_raw

# Orders the versions of one key: load time, then fingerprint.
_STAMP = ["_inserted_at", "_row_hash"]


@dataclass
class RunResult:
    """Row counts per built table, the check report, and whether all passed."""

    tables: DataFrame
    report: DataFrame
    passed: bool

    def raise_if_failed(self) -> None:
        if not self.passed:
            require_passed(self.report, "previous tables were kept; ")


def rebuild(raw: DataFrame, categories: DataFrame, warehouse: str) -> RunResult:
    """Build all models from the raw log, check them, then publish.

    Staging and the wide panel are stored once and shared by the models built on
    them. The five stored tables are written into one new version of the
    warehouse; the checks run on those written files; only when every check
    passes does one marker make the whole version current. A failed check leaves
    the previous version current. The report is written in every case.
    """
    spark = raw.sparkSession
    stg = materialize(models.staging_long(raw))
    wide = materialize(models.wide_panel(stg))
    built = {
        "dim_pays": models.dim_country(stg),
        "dim_annee": models.dim_year(stg),
        "dim_indicateur": models.dim_indicator(stg, categories),
        "fact_valeurs": models.fact_values(stg),
        "fct_indicateurs_ml": models.ml_features(wide),
    }
    sinks.as_view(stg, catalog.STAGING_VIEW)
    sinks.as_view(wide, catalog.WIDE_VIEW)

    version = sinks.new_version_id()
    checked = {"stg_indicateurs": stg, "int_indicateurs": wide}
    for name in catalog.STORED_TABLES:
        location = paths.join(sinks.version_location(warehouse, version), name)
        sinks.overwrite(built[name], location)
        checked[name] = spark.read.parquet(location)

    report = materialize(evaluate(checked, models.DECLARED_CHECKS))
    sinks.publish(report, paths.join(warehouse, "quality_report"))
    passed = report.where(~F.col("passed")).isEmpty()
    if passed:
        sinks.make_current(spark, warehouse, version)

    counts = [
        checked[name].agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in models.MODEL_ORDER
    ]
    return RunResult(reduce(DataFrame.unionByName, counts), report, passed)


def release(raw: DataFrame, categories: DataFrame, warehouse: str) -> RunResult:
    """Rebuild the warehouse; a failed check ends the run in :class:`CheckFailed`
    after the report has been written."""
    result = rebuild(raw, categories, warehouse)
    result.raise_if_failed()
    return result


def refresh(pages: DataFrame, raw_locations: list[str], target: str, categories: DataFrame, warehouse: str,
            batch_time: datetime, must_pass: bool = True) -> RunResult:
    """A full run: append the fetch's new records to the raw log at ``target``, then
    rebuild, check and publish every model over the whole log.

    A failed check ends the run in :class:`CheckFailed`, with the report written and
    the last good tables still current; without ``must_pass`` the result tells instead.
    The appended records stay, so a repeated run appends nothing and builds the same.
    """
    spark = pages.sparkSession
    ingest.ingest(pages, read_raw(spark, *raw_locations, target=target), target, batch_time)
    build = release if must_pass else rebuild
    return build(read_raw(spark, *raw_locations, target=target), categories, warehouse)


def release_in_turn(builds: list[tuple[DataFrame, DataFrame]], warehouse: str) -> DataFrame:
    """Release several builds (raw log, category lookup) one after the other into
    one warehouse, going on after a failed one. Per release and stored table:
    failed checks, whether it was published, and the rows that readers find
    afterwards (NULL before the first published release)."""
    spark = builds[0][0].sparkSession
    rows = []
    for number, (raw, categories) in enumerate(builds, start=1):
        try:
            release(raw, categories, warehouse)
            published = True
        except CheckFailed:
            published = False
        report = sinks.read_current(spark, paths.join(warehouse, "quality_report"))
        failed = report.where("failures > 0").count()
        readable = sinks.current_location(spark, warehouse) is not None
        rows += [(number, name, failed, published,
                  sinks.read_current(spark, warehouse, name).count() if readable else None)
                 for name in catalog.STORED_TABLES]
    return spark.createDataFrame(
        rows, "release bigint, table_name string, failed_checks bigint, published boolean, readable_rows bigint")


def versioned_staging(raw: DataFrame) -> DataFrame:
    """Staging rows, one per key, plus the version stamp (load time, fingerprint) of
    the raw row that won, needed to merge later batches by recency."""
    versions = clean.valid_keys(raw).select(
        F.col("countryiso3code").alias("pays_code"),
        F.col("country.value").alias("pays_nom"),
        F.col("date").cast("long").alias("annee"),
        F.col("indicator.id").alias("indicateur_code"),
        F.col("indicator.value").alias("indicateur_nom"),
        F.col("value").alias("valeur"),
        F.col("inserted_at").alias("_inserted_at"),
        F.col("row_hash").alias("_row_hash"),
    )
    return clean.latest_per_key(versions, STAGING_KEY, _STAMP)


def merge_into_staging(batch_raw: DataFrame, location: str, part: int) -> None:
    """Add the newest version of every key in a batch of raw rows to the stored
    staging table. Only these rows are written; the newest version, a NULL value
    included, wins when the table is read. Running a batch again changes nothing."""
    sinks.write_part(versioned_staging(batch_raw), location, part)


def read_staging_table(spark: SparkSession, location: str) -> DataFrame:
    """The newest version of every key in a stored staging table.

    A part holds one version of a key. Where every part was loaded after the one
    before, its number alone tells the newest, and no stamp needs to be shuffled.
    """
    parts = sinks.read_parts(spark, location)
    loaded = F.unix_micros("_inserted_at")
    spans = parts.groupBy(sinks.PART).agg(F.min(loaded).alias("first"), F.max(loaded).alias("last")).orderBy(sinks.PART).collect()
    in_order = all(a["last"] < b["first"] for a, b in pairwise(spans))
    return sinks.newest_rows(parts, STAGING_KEY, None if in_order else _STAMP).select(*STAGING_COLUMNS)
