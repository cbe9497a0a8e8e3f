"""Streams over a raw log that arrives in several files, stopped and resumed."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from panelspark import streaming
from panelspark.plans import jobs, models
from panelspark.sources import paths, sinks
from panelspark.sources.tables import read_raw, table_path
from tests.builders import B1, B2, body, page_frame, raw_frame, raw_row, record


def split_log(spark, sf0001, parts=4):
    """Copy the raw log into a folder of ``parts`` files, in stored order."""
    from pyspark.sql import Window

    raw = read_raw(spark, table_path(sf0001, "raw_observations"))
    ordered = raw.withColumn("_i", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_n", F.row_number().over(Window.orderBy("_i")) - 1)
    n = raw.count()
    chunk = n // parts + 1
    folder = tempfile.mkdtemp(prefix="rawlog-")
    for i in range(parts):
        part = ordered.where((F.col("_n") >= i * chunk) & (F.col("_n") < (i + 1) * chunk)).drop("_i", "_n")
        part.coalesce(1).write.parquet(os.path.join(folder, f"p{i}"))
    return folder, raw


def staged_files(folder):
    out = []
    for d in sorted(os.listdir(folder)):
        for f in os.listdir(os.path.join(folder, d)):
            if f.endswith(".parquet"):
                out.append(os.path.join(folder, d, f))
    return out


def feed(src_files, dest, upto):
    os.makedirs(dest, exist_ok=True)
    for i, f in enumerate(src_files[:upto]):
        target = os.path.join(dest, f"part-{i:03d}.parquet")
        if not os.path.exists(target):
            with open(f, "rb") as a, open(target, "wb") as b:
                b.write(a.read())


def run_twice(spark, build, src_files):
    """Run a stream over the first half of the files, stop, add the rest, resume."""
    work = tempfile.mkdtemp(prefix="stream-")
    source = os.path.join(work, "source")
    checkpoint = os.path.join(work, "checkpoint")
    out = os.path.join(work, "out")
    for upto in (len(src_files) // 2, len(src_files)):
        feed(src_files, source, upto)
        stream = streaming.read_raw_stream(spark, source, files_per_batch=1)
        streaming.run_until_caught_up(build(stream, out, checkpoint, work))
    return out


def by_year(rows):
    return sorted(rows, key=lambda r: r.annee)


def arrive(frame, folder, number):
    frame.coalesce(1).write.parquet(os.path.join(folder, f"arrived={number}"))


def test_a_late_row_withdraws_an_alert(spark):
    work = tempfile.mkdtemp(prefix="alerts-")
    source, values, sink, checkpoint = (os.path.join(work, d) for d in ("source", "values", "sink", "checkpoint"))
    between = B1 + (B2 - B1) / 2
    standing = []
    for number, rows in enumerate([
        [raw_row("AAA", "Alpha", "2001", None, 10.0, B1), raw_row("AAA", "Alpha", "2001", None, 100.0, B2)],
        [raw_row("AAA", "Alpha", "2001", None, 90.0, between)],
    ]):
        arrive(raw_frame(spark, rows), source, number)
        stream = streaming.read_raw_stream(spark, source)
        streaming.run_until_caught_up(streaming.revision_alert_stream(stream, values, sink, checkpoint))
        standing.append([(r.changed_at.month, r.old_value, r.new_value)
                         for r in streaming.current_alerts(spark, sink).collect()])
    assert standing == [[(2, 10.0, 100.0)], [(1, 10.0, 90.0)]]


def test_a_series_waits_until_all_its_pages_are_good(spark):
    work = tempfile.mkdtemp(prefix="pages-")
    source, log, target, checkpoint = (os.path.join(work, d) for d in ("source", "log", "target", "checkpoint"))
    raw_frame(spark, []).write.parquet(log)
    page = lambda series, number, value, pages=2: (
        series, number, 200, body([record("AAA", str(2000 + number), series, value)], pages=pages, page=number))
    seen = []
    for number, rows in enumerate([
        [page("HEALS", 1, 1.0), ("HEALS", 2, 500, "down"), page("LATE", 1, 2.0), page("ONE", 1, 3.0, pages=1)],
        [page("LATE", 2, 4.0), ("NEVER", 1, None, None)],
        [page("HEALS", 2, 5.0), page("ONE", 1, 6.0, pages=1)],
        [("HEALS", 1, 500, "down")],
    ]):
        late = page_frame(spark, rows).withColumn("fetched_at", F.expr(f"fetched_at + INTERVAL {number} HOURS"))
        arrive(late, source, number)
        pages = streaming.read_page_stream(spark, source)
        streaming.run_until_caught_up(streaming.page_ingest_stream(pages, [log], target, checkpoint))
        seen.append(sorted(r.value for r in read_raw(spark, target=target).collect()))
    assert seen == [[3.0], [2.0, 3.0, 4.0], *[[1.0, 2.0, 3.0, 4.0, 5.0, 6.0]] * 2]
    held = spark.read.format("statestore").option("stateVarName", "answers").load(checkpoint)
    assert sorted(r.key.series for r in held.select("key").collect()) == ["HEALS", "NEVER"]


def test_a_merge_cut_short_loses_no_row(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "staging")
    stored = raw_frame(spark, [raw_row("AAA", "Alpha", str(y), "X", 1.0, B1) for y in range(2000, 2010)])
    batch = raw_frame(spark, [raw_row("AAA", "Alpha", str(y), "X", None, B2) for y in range(2005, 2012)])
    jobs.merge_into_staging(stored, table, part=0)
    # A stop left some of the batch's files, but no mark that it is complete.
    jobs.merge_into_staging(batch.limit(2), table, part=1)
    os.remove(os.path.join(table, "part=1", "_SUCCESS"))
    jobs.merge_into_staging(batch, table, part=1)
    files = paths.list_names(spark, os.path.join(table, "part=1"))
    jobs.merge_into_staging(batch, table, part=1)
    assert paths.list_names(spark, os.path.join(table, "part=1")) == files
    want = models.staging_long(stored.unionByName(batch)).collect()
    assert by_year(jobs.read_staging_table(spark, table).collect()) == by_year(want) and len(want) == 12

    folded = table + "-folded"
    sinks.fold_parts(spark, table, folded, ["pays_code", "annee", "indicateur_code"], ["_inserted_at", "_row_hash"])
    assert spark.read.parquet(folded).count() == 12
    assert by_year(jobs.read_staging_table(spark, folded).collect()) == by_year(want)
