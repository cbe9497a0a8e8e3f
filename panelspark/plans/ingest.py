"""Incremental ingestion of saved page responses into the append-only raw log.

Steps: validate pages, drop every series with a bad page, decode records,
drop records the log already holds, stamp the batch with one load time and a
fingerprint, append. Records never pass through the driver; the driver only
sees counts.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions import row_fingerprint
from panelspark.operators.quality import CheckFailed
from panelspark.schema import RAW_COLUMNS, RECORD_FIELDS, RECORD_SCHEMA
from panelspark.session import materialize
from panelspark.sources import pages as page_ops
from panelspark.sources import sinks


class NoRecords(CheckFailed):
    """No series of the fetch run yielded a record."""


def fetched_records(pages: DataFrame) -> DataFrame:
    """Records of surviving series, repeats kept, with the eight record fields."""
    return page_ops.surviving_records(pages).select(*RECORD_FIELDS)


def same_record(left: str, right: str) -> Column:
    """NULL-safe equality of the eight record fields of two aliased frames."""
    return reduce(
        lambda a, b: a & b,
        [F.col(f"{left}.{f}").eqNullSafe(F.col(f"{right}.{f}")) for f in RECORD_FIELDS],
    )


def known_candidates(batch: DataFrame, history: DataFrame) -> DataFrame:
    """History records that equal some batch record, repeats kept.

    Spark picks the join from the size of the batch. Neither side is made distinct:
    that would shuffle it once more and changes nothing for semi and anti joins.
    """
    return history.select(*RECORD_FIELDS).alias("h").join(
        batch.select(*RECORD_FIELDS).alias("b"), same_record("h", "b"), "left_semi")


def new_rows_only(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Batch records not equal (NULL-safe, on all eight fields) to any history
    record; repeats inside the batch are all kept."""
    known = known_candidates(batch, history)
    return batch.alias("b").join(known.alias("k"), same_record("b", "k"), "left_anti")


def stamp_batch(records: DataFrame, batch_time: datetime) -> DataFrame:
    """Raw-log rows: the record fields, a fingerprint and one shared load time."""
    return records.select(
        *RECORD_FIELDS,
        row_fingerprint(RECORD_SCHEMA).alias("row_hash"),
        F.lit(batch_time).cast("timestamp").alias("inserted_at"),
    ).select(*RAW_COLUMNS)


def newest_rows(raw: DataFrame, n: int, load_counts: list[tuple[int, int]] | None = None) -> DataFrame:
    """The first ``n`` raw rows ordered by inserted_at descending, then
    row_hash ascending (all rows if fewer).

    A global ORDER BY ... LIMIT would funnel the top ``n`` of every task into
    one partition. Instead: count rows per load time (one row per load), keep
    whole loads from the newest down, and cut the boundary load with a
    histogram of row_hash prefixes, so only one prefix bucket needs an exact
    ordered limit. Only counts reach the driver. ``load_counts`` gives the
    (load time in microseconds, rows) pairs when the caller already knows them.
    """
    if load_counts is None:
        micros = F.unix_micros("inserted_at")
        load_counts = [(r["t"], r["count"]) for r in raw.groupBy(micros.alias("t")).count().collect()]
    per_load = sorted(load_counts, reverse=True)
    taken, cutoff, need = 0, None, 0
    for t, count in per_load:
        if taken + count >= n:
            cutoff, need = t, n - taken
            break
        taken += count
    if cutoff is None:
        return raw
    at_cutoff = F.timestamp_micros(F.lit(cutoff))
    newer = raw.where(F.col("inserted_at") > at_cutoff)
    if need == 0:
        return newer
    boundary = raw.where(F.col("inserted_at") == at_cutoff)
    # Ascending order puts NULL hashes first; they form their own bucket.
    prefix = F.substring("row_hash", 1, 4)
    buckets = boundary.groupBy(prefix.alias("p")).count().collect()
    buckets.sort(key=lambda r: (r["p"] is not None, r["p"] or ""))
    before, cut, rest = 0, None, 0
    for b in buckets:
        if before + b["count"] >= need:
            cut, rest = b, need - before
            break
        before += b["count"]
    if cut["p"] is None:
        whole = boundary.where(F.lit(False))
        edge = boundary.where(prefix.isNull())
    else:
        whole = boundary.where(prefix.isNull() | (prefix < F.lit(cut["p"])))
        edge = boundary.where(prefix == F.lit(cut["p"]))
    edge = edge.orderBy(F.col("row_hash").asc()).limit(rest)
    return newer.unionByName(whole).unionByName(edge)


def recent_hashes(raw: DataFrame, n: int) -> DataFrame:
    """Distinct fingerprints among the newest ``n`` raw rows."""
    return newest_rows(raw, n).select("row_hash").distinct()


def ingest_batch(pages: DataFrame, raw: DataFrame, batch_time: datetime,
                 history_limit: int | None = None) -> DataFrame:
    """The rows an ingestion run appends, materialised in the shared folder.

    ``history_limit`` restricts the known records to the newest raw rows, as
    the original loader did; by default the whole log is consulted.
    Raises :class:`NoRecords` when no surviving series holds a record.
    """
    records = materialize(fetched_records(pages))
    if records.isEmpty():
        raise NoRecords("no series yielded a record: nothing to load")
    history = raw if history_limit is None else newest_rows(raw, history_limit)
    return materialize(stamp_batch(new_rows_only(records, history), batch_time))


def ingest(pages: DataFrame, raw: DataFrame, target: str, batch_time: datetime,
           history_limit: int | None = None) -> DataFrame:
    """Run one ingestion: compute the new rows, then append them to ``target``
    (created if missing, untouched when there is nothing new).

    The batch is materialised before the write, so the returned frame keeps
    the appended rows even though the log it was diffed against has grown.
    """
    batch = ingest_batch(pages, raw, batch_time, history_limit)
    sinks.append(batch, target)
    return batch


def ingest_counts(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """One row: records fetched, distinct records already known, new records.

    Three independent aggregates are stacked and folded into one row, so no
    join is needed and each count is 0 rather than NULL when nothing counts.
    """
    records = materialize(fetched_records(pages))
    new = new_rows_only(records, raw)
    parts = [
        records.select(F.lit("fetched_records").alias("k")),
        raw.select(*RECORD_FIELDS).distinct().select(F.lit("known_records").alias("k")),
        new.select(F.lit("new_records").alias("k")),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.agg(
        *[F.count_if(F.col("k") == F.lit(name)).cast("long").alias(name)
          for name in ("fetched_records", "known_records", "new_records")]
    )
