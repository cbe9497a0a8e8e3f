"""Successive loads into one raw log, the windowed look-back and fingerprints."""

from __future__ import annotations

import hashlib
import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from panelspark.plans import ingest, models
from panelspark.schema import RAW_SCHEMA, RECORD_SCHEMA
from panelspark.functions import row_fingerprint
from panelspark.sources.tables import read_raw
from tests.builders import body, page_frame, record

X1 = record("AAA", "2020", "SP.POP.TOTL", 1.0)
Y2 = record("BBB", "2020", "SP.POP.TOTL", 2.0)
X5 = record("AAA", "2020", "SP.POP.TOTL", 5.0)
Z7 = record("CCC", "2020", "SP.POP.TOTL", 7.0)
X8 = record("AAA", "2020", "SP.POP.TOTL", 8.0)
X9 = record("AAA", "2020", "SP.POP.TOTL", 9.0)
T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def staged_x(spark, target):
    stg = models.staging_long(read_raw(spark, target))
    return stg.where(F.col("pays_code") == "AAA").first().valeur


def test_load_sequence(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="raw-"), "raw")
    steps = [
        ([X1, Y2], None, 2, 2, 1.0, False),
        ([X1, Y2], None, 0, 2, 1.0, True),
        ([X5, Y2], None, 1, 3, 5.0, False),
        ([X1], None, 0, 3, 5.0, False),
        ([Z7, Z7], None, 2, 5, 5.0, False),
        ([X1], 2, 1, 6, 1.0, False),
    ]
    for i, (records, limit, appended, total, x, reorder) in enumerate(steps):
        pages = page_frame(spark, [("S", 1, 200, body(records, reorder=reorder))])
        raw = read_raw(spark, target=target)
        batch = ingest.ingest(pages, raw, target, T0 + timedelta(days=i), history_limit=limit)
        assert batch.count() == appended, i
        assert read_raw(spark, target).count() == total, i
        assert staged_x(spark, target) == x, i
    pages = page_frame(spark, [("S", 1, 200, body([X8, X9]))])
    ingest.ingest(pages, read_raw(spark, target), target, T0 + timedelta(days=9))
    rows = read_raw(spark, target).where(F.col("inserted_at") == T0 + timedelta(days=9)).collect()
    winner = max(rows, key=lambda r: r.row_hash)
    assert staged_x(spark, target) == winner.value


def test_fingerprint_is_pinned(spark):
    df = spark.createDataFrame(
        [((None, "Côte"), 5)], "a struct<id:string,v:string>, z int"
    )
    from panelspark.functions.scalars import record_struct

    text = df.select(F.to_json(record_struct(df.schema, ["z", "a"]), {"ignoreNullFields": "false"})).first()[0]
    assert text == '{"a":{"id":null,"v":"Côte"},"z":5}'
    digest = df.select(row_fingerprint(df.schema, ["z", "a"])).first()[0]
    assert digest == hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_fingerprint_laws(spark):
    rows = [
        (("A", "x"), ("X", "n"), "AAA", "2020", 1.0, "", "", 0),
        (("A", "x"), ("X", "n"), "AAA", "2020", 1.0, "", "", 0),
        (("A", "x"), ("X", "n"), "AAA", "2020", None, "", "", 0),
        (("A", "x"), ("X", "n"), "AAA", "2020", 1.0, None, "", 0),
    ]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    hashes = [r[0] for r in df.select(row_fingerprint(RECORD_SCHEMA)).collect()]
    assert hashes[0] == hashes[1] and len(set(hashes)) == 3


def test_newest_rows_matches_a_global_sort(spark):
    # Invented rows: four loads, hashes spread over many prefixes.
    rows = []
    for load in range(4):
        for i in range(300):
            h = hashlib.sha256(f"{load}-{i}".encode()).hexdigest()
            rows.append((("A", "x"), ("X", "n"), "AAA", str(2000 + i % 20), float(i), "", "", 0, h,
                         T0 + timedelta(days=load)))
    raw = spark.createDataFrame(rows + rows[:5], RAW_SCHEMA)
    for n in (1, 299, 300, 301, 777, 5000):
        expect = sorted(rows + rows[:5], key=lambda r: (-r[9].timestamp(), r[8]))[:n]
        got = ingest.newest_rows(raw, n).collect()
        assert sorted(r.row_hash for r in got) == sorted(r[8] for r in expect), n
