"""Exact deduplication as a stateful stream.

Documents arrive as small records: digest, stable identifier and the place of
the content. Keyed state on disk (RocksDB, checkpointed to the shared folder)
holds one entry per digest and never expires, so a later batch still meets the
copies of an earlier one. Where a digest was hit again, the full bytes decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.session import materialize, run_folder

#: State on disk. Without preallocated files, each of many partitions takes only
#: the space of its own entries instead of some 4 MB more.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Parts in which a large group of copies is compared.
SALTS = 16


class DigestCollision(RuntimeError):
    """Different texts with one SHA-256 digest."""


def arrivals(docs: DataFrame, place: Column | None = None) -> DataFrame:
    """One record per document: digest of its text (NULL counts as empty),
    doc_id, and the row's place in the input, or ``place`` if given."""
    return docs.select(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"), "doc_id",
                       (F.monotonically_increasing_id() if place is None else place).alias("locator"))


def update_state(spark: SparkSession, records: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream the records that are new under ``records`` into the state at
    ``checkpoint`` and return the state: per digest the row that stays (largest
    doc_id, then latest place) and the number of rows seen.

    Run it again after more records have been written and it continues where it
    stopped; a run that broke off is resumed from its last whole batch.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        incoming = (spark.readStream.schema("text_sha256 string, doc_id long, locator long")
                    .option("maxFilesPerTrigger", files_per_batch).parquet(records))
        state = incoming.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "locator")).alias("stays"),
                                                    F.count("*").alias("group_size"))
        (state.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())
        stored = spark.read.format("statestore").load(checkpoint)
        stays, group_size = (f"value.`{field.name}`" for field in stored.schema["value"].dataType.fields)
        return materialize(stored.select(F.col("key.text_sha256"), F.col(stays).alias("stays"),
                                         F.col(group_size).alias("group_size")))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def check_bytes(docs: DataFrame, state: DataFrame) -> None:
    """Compare the full texts under every digest that was hit more than once;
    fail if any differ. Large groups are compared in parts first, and only one
    smallest and one largest text of each part travel on."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    hits = state.where("group_size > 1").select("text_sha256", salts)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.sha2(text.cast("binary"), 256).alias("text_sha256"), text.alias("text"),
                                  F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    differing = (texts.join(hits, ["text_sha256", "salt"])
                 .groupBy("text_sha256", "salt").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                 .groupBy("text_sha256").agg(F.min("low").alias("low"), F.max("high").alias("high"))
                 .where("low <> high").select("text_sha256").limit(1).collect())
    if differing:
        raise DigestCollision(differing[0]["text_sha256"])


def _judge(docs: DataFrame, records: DataFrame) -> DataFrame:
    """The ``records`` of ``docs``, each beside the state of its digest."""
    spark = docs.sparkSession
    folder = run_folder(spark, "copies")
    stored = f"{folder}/records"
    records.write.parquet(stored)
    state = update_state(spark, stored, f"{folder}/state")
    check_bytes(docs, state)
    return spark.read.schema("text_sha256 string, doc_id long, locator long").parquet(stored).join(state, "text_sha256")


def find_copies(docs: DataFrame) -> DataFrame:
    """Group documents with identical texts; the largest doc_id of a group stays.

    Returns one row per input row: doc_id, keep_id, group_size, kept and
    text_sha256. NULL and empty texts are equal. Of rows that repeat a doc_id and
    its text, one stays. A NULL doc_id ranks below all others. Other columns are
    ignored.
    """
    return _judge(docs, arrivals(docs)).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size",
        (F.col("locator") == F.col("stays.locator")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows that ``find_copies`` marks as kept, with all their columns.

    A doc_id may be repeated or NULL, so rows are told apart by their place. It is
    stored with them, because a frame computed twice may come in another order.
    """
    placed = materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("locator")))
    texts = placed.select("row.doc_id", "row.text", "locator")
    copies = _judge(texts, arrivals(texts, F.col("locator"))).where("locator <> stays.locator").select("locator")
    return placed.join(copies, "locator", "left_anti").select("row.*")
