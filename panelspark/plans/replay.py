"""Replay the raw log's loads through the original loader's windowed check.

Each past load is re-ingested in load-time order against a rebuilt log,
consulting only its newest ``window`` rows as known, as the original loader
did. The outcome shows how many records the bounded look-back lets back in
as duplicates of older rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelspark.plans.ingest import newest_rows, same_record
from panelspark.schema import RAW_COLUMNS, RECORD_FIELDS
from panelspark.session import run_folder
from panelspark.sources import loads, paths


def replay_loads(spark: SparkSession, raw: DataFrame, folder: str, window: int) -> DataFrame:
    """Rebuild the log load by load under ``folder`` and report per load.

    The log is first stored by load, so that each step opens only its own load.
    Each appended load is written to its own sub-folder, which cuts the
    lineage at every step. The known window only ever needs the newest loads,
    found from the row counts kept per load, so each step reads a bounded
    slice of the rebuilt log, never all of it.
    """
    micros = F.unix_micros("inserted_at")
    by_load = run_folder(spark, "loads")
    loads.append_loads(raw, by_load)
    batch_sizes = dict(loads.read_loads(spark, by_load).groupBy(loads.LOAD).count().collect())
    appended: list[tuple[str, int, int]] = []  # (folder, rows, load micros) per replayed load
    progress = []  # (load micros, rows in the load, rows appended, log rows after the load)
    for i, t in enumerate(sorted(batch_sizes)):
        batch = loads.read_loads(spark, by_load, load=t)
        needed, counts, total = [], [], 0
        for location, rows, load_t in reversed(appended):
            needed.append(location)
            counts.append((load_t, rows))
            total += rows
            if total >= window:
                break
        if needed:
            recent = spark.read.parquet(*needed).select(*RAW_COLUMNS)
            known = newest_rows(recent, window, load_counts=counts)
            # The known set holds at most ``window`` rows, a fixed bound, so it
            # is broadcast and the load is filtered without a shuffle.
            new = batch.select(*RAW_COLUMNS).alias("b").join(
                F.broadcast(known.select(*RECORD_FIELDS).distinct()).alias("k"),
                same_record("b", "k"),
                "left_anti",
            )
        else:
            new = batch.select(*RAW_COLUMNS)
        target = paths.join(folder, f"load={i:06d}")
        new.select(*RAW_COLUMNS).write.mode("overwrite").parquet(target)
        n_new = spark.read.parquet(target).count()
        appended.append((target, n_new, t))
        progress.append((t, batch_sizes[t], n_new, (progress[-1][3] if progress else 0) + n_new))

    steps = spark.createDataFrame(progress, "t long, batch_rows long, appended long, log_rows long")
    if appended:
        rebuilt = spark.read.parquet(*[a[0] for a in appended]).select(*RAW_COLUMNS)
        # Copies of one record are pre-counted per load, so the window below
        # holds at most one row per load for each record.
        per_record_load = rebuilt.groupBy(*RECORD_FIELDS, micros.alias("t")).agg(
            F.count(F.lit(1)).alias("n")
        )
        first = F.min("t").over(Window.partitionBy(*RECORD_FIELDS))
        reinserted = (
            per_record_load.withColumn("_first", first)
            .where(F.col("t") > F.col("_first"))
            .groupBy("t")
            .agg(F.sum("n").alias("reinserted_duplicates"))
        )
    else:
        reinserted = spark.createDataFrame([], "t long, reinserted_duplicates long")
    return (
        steps.join(reinserted, "t", "left")
        .select(
            F.timestamp_micros("t").alias("load_at"),
            "batch_rows",
            (F.col("batch_rows") - F.col("appended")).alias("skipped_as_known"),
            "appended",
            F.coalesce("reinserted_duplicates", F.lit(0)).cast("long").alias("reinserted_duplicates"),
            "log_rows",
        )
    )
