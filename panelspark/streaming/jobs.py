"""Streaming jobs over the append-only raw log and saved page responses.

Every job keeps its progress in a checkpoint folder, so after a stop it
resumes at the first unprocessed file. Sinks are either Spark's file sink
(exactly-once through its metadata log) or tables to which each micro-batch
adds one numbered part, so a batch replayed after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelspark.operators import clean, history
from panelspark.plans import ingest as ingest_plan
from panelspark.plans.jobs import merge_into_staging
from panelspark.schema import PAGE_SCHEMA, RAW_SCHEMA
from panelspark.session import materialize
from panelspark.sources import sinks
from panelspark.sources.tables import read_raw
from panelspark.streaming.series_pages import whole_series

ALERT_KEY = ["pays_code", "annee", "indicateur_code", "changed_at"]
_KEY_FIELDS = [
    T.StructField("pays_code", T.StringType()),
    T.StructField("annee", T.LongType()),
    T.StructField("indicateur_code", T.StringType()),
]
_FIGURES = T.StructType([T.StructField(name, T.DoubleType())
                         for name in ("old_value", "new_value", "abs_change", "rel_change_pct")])
ALERT_SCHEMA = T.StructType([*_KEY_FIELDS, T.StructField("changed_at", T.TimestampType()), *_FIGURES.fields])
_VALUE_SCHEMA = T.StructType([
    *_KEY_FIELDS,
    T.StructField("value", T.DoubleType()),
    T.StructField("row_hash", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
])
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, not in memory."""
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE) if before is None else spark.conf.set(_STATE_STORE, before)


def stream_location(spark: SparkSession, location: str) -> str:
    """The file source watches folders or glob patterns; a single stored file
    is addressed through a glob that matches only itself."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return location[:-1] + "[" + location[-1] + "]"
    return location


def read_raw_stream(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw log as a stream of its files, oldest first."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_location(spark, location))


def read_page_stream(spark: SparkSession, location: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_location(spark, location))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def quarantine_stream(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append rows with a missing country code or year, with the reason, to a
    Parquet sink."""
    return (
        clean.quarantine(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def latest_upsert_stream(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Keep a stored staging table current: each micro-batch adds its newest
    rows, and the newest version wins by load time then fingerprint, so late rows
    never replace a newer version. Read it with ``plans.jobs.read_staging_table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into_staging(batch, table, batch_id)

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _updated_rows(counts: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Add each micro-batch's updated groups to ``table``; the latest count wins."""
    with _state_on_disk(counts.sparkSession):
        return (
            counts.writeStream.foreachBatch(lambda batch, batch_id: sinks.write_part(batch, table, batch_id))
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def fingerprint_stream(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Per fingerprint: first load time and number of copies. Read the result with
    ``sources.sinks.newest_rows`` by ``row_hash``."""
    counts = stream.groupBy("row_hash").agg(
        F.min("inserted_at").alias("first_at"), F.count(F.lit(1)).alias("copies")
    )
    return _updated_rows(counts, table, checkpoint)


def daily_counts_stream(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Rows and NULL values per UTC day of load time. State is one row per day
    and never expires, so a row counts for its day however late it comes. Read the
    result with ``sources.sinks.newest_rows`` by ``window_start``."""
    daily = (
        stream.groupBy(F.window("inserted_at", "1 day"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("value").isNull()).cast("long").alias("null_value_count"),
        )
        .select(F.col("window.start").alias("window_start"), "row_count", "null_value_count")
    )
    return _updated_rows(daily, table, checkpoint)


def _with_earlier(batch: DataFrame, batch_id: int, table: str, schema: T.StructType, keys: list[str],
                  buckets: int) -> tuple[DataFrame, DataFrame]:
    """Store a micro-batch by key bucket; return the distinct keys in it and all
    rows stored for them so far. Only the buckets of these keys are read."""
    spark = batch.sparkSession
    rows = batch.withColumn("bucket", sinks.bucket_of(keys, buckets))
    sinks.write_part(rows.repartition(buckets, "bucket"), table, batch_id, ["bucket"])
    stored = sinks.read_parts(spark, table, T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())]))
    touched = stored.where(F.col(sinks.PART) == batch_id).select(*keys, "bucket").distinct()
    numbers = [r["bucket"] for r in touched.select("bucket").distinct().collect()]
    so_far = stored.where(F.col("bucket").isin(numbers) & (F.col(sinks.PART) <= batch_id))
    return touched.select(*keys), _of_keys(so_far, touched, keys).select(*schema.fieldNames())


def _of_keys(df: DataFrame, touched: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key occurs in ``touched``; missing key parts equal each other."""
    wanted = touched.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return df.join(wanted, reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_semi")


def revision_alert_stream(stream: DataFrame, values_table: str, alerts_sink: str, checkpoint: str,
                          threshold_pct: float = 50.0, buckets: int = 64) -> StreamingQuery:
    """Alerts for large revisions, judged in load-time order.

    A batch stores its values and judges anew the keys it touched, over their
    whole load history. The sink is append-only: it receives new alerts
    (``raised``) and, where a late row shows that an earlier alert was wrong, its
    withdrawal. :func:`current_alerts` folds both.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched, values = _with_earlier(history.keyed_versions(batch), batch_id, values_table, _VALUE_SCHEMA,
                                        history.OBSERVATION, buckets)
        per_load = clean.latest_per_key(values, history.OBSERVATION + ["inserted_at"], ["row_hash"])
        now = history.large_changes(history.changes_from_values(per_load), threshold_pct)
        before = _of_keys(current_alerts(spark, alerts_sink, before_batch=batch_id), touched, history.OBSERVATION)
        figures = F.struct(*_FIGURES.fieldNames())
        events = (
            now.select(*ALERT_KEY, figures.alias("now"), F.lit(None).cast(_FIGURES).alias("before"))
            .unionByName(before.select(*ALERT_KEY, F.lit(None).cast(_FIGURES).alias("now"),
                                       figures.alias("before")))
            .groupBy(*ALERT_KEY).agg(F.max("now").alias("now"), F.max("before").alias("before"))
            .where(~F.col("now").eqNullSafe(F.col("before")))
            .select(*ALERT_KEY, F.coalesce("now", "before").alias("figures"), F.col("now").isNotNull().alias("raised"))
            .select(*ALERT_KEY, "figures.*", "raised")
        )
        sinks.write_part(events, alerts_sink, batch_id)

    return (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_alerts(spark: SparkSession, alerts_sink: str, before_batch: int | None = None) -> DataFrame:
    """The alerts that stand: raised and not withdrawn since."""
    schema = T.StructType([*ALERT_SCHEMA.fields, T.StructField("raised", T.BooleanType())])
    events = sinks.read_parts(spark, alerts_sink, schema)
    if before_batch is not None:
        events = events.where(F.col(sinks.PART) < before_batch)
    return sinks.newest_rows(events, ALERT_KEY).where("raised").select(*ALERT_SCHEMA.fieldNames())


def page_ingest_stream(page_stream: DataFrame, raw_locations: list[str], target: str,
                       checkpoint: str) -> StreamingQuery:
    """Ingest saved pages as they arrive, one whole series at a time.

    Pages wait in the stream's state until their series is complete and free of bad
    pages (see :class:`~panelspark.streaming.series_pages.SeriesPages`); then they
    leave it, are decoded, diffed against the whole raw log and appended to ``target``.

    The batch time is the latest fetch time of the ingested pages, so a replayed
    batch is stamped identically. Its records are known by then, so it appends only
    what a stop kept from being written.
    """
    spark = page_stream.sparkSession
    # The log's files are compared with the declared schema once, not per batch.
    read_raw(spark, *raw_locations, target=target)

    def process(batch: DataFrame, batch_id: int) -> None:
        ready = materialize(batch)
        batch_time: datetime | None = ready.agg(F.max("fetched_at")).first()[0]
        if batch_time is None:
            return
        raw = read_raw(spark, *raw_locations, target=target, check=False)
        try:
            ingest_plan.ingest(ready, raw, target, batch_time)
        except ingest_plan.NoRecords:
            return

    with _state_on_disk(spark):
        return (
            whole_series(page_stream).writeStream.foreachBatch(process)
            .outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
