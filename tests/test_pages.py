"""Page validation, failed series and record decoding on made-up responses."""

from __future__ import annotations

import pytest

from panelspark.plans import ingest
from panelspark.sources import pages as page_ops
from tests.builders import body, page_frame, record

R = record("AAA", "2020", "SP.POP.TOTL", 1.0)


def errors(spark, bodies, status=200):
    df = page_frame(spark, [("S", i, status, b) for i, b in enumerate(bodies)])
    return [r.error for r in page_ops.validate_pages(df).orderBy("page").collect()]


def test_shapes(spark):
    assert errors(spark, [
        '[{"pages":2,"total":3},[{"a":1},{"a":2}]]',
        '[{"total":null},[{"a":1}]]',
        '[ {"total" : 0} , [ ] ]',
        '{"total":1}',
        '[{"message":[]}]',
        '[1,[]]',
        '[{"pages":1},[]]',
        '[{"total":0},null]',
        '<html>',
        None,
    ]) == [None, None, None, "wrong_shape", "wrong_shape", "wrong_shape", "wrong_shape", "wrong_shape",
           "not_json", "not_json"]


def test_status(spark):
    assert errors(spark, ["[{\"total\":0},[]]"], status=500) == ["http_status"]
    assert errors(spark, ["[{\"total\":0},[]]"], status=None) == ["transport"]


def test_one_bad_page_drops_the_series(spark):
    pages = page_frame(spark, [
        ("A", 1, 200, body([R], total=2, pages=2)),
        ("A", 2, 500, "<html>error</html>"),
        ("B", 1, 200, body([R])),
    ])
    kept = page_ops.drop_failed_series(pages).collect()
    assert {(r.series, r.page) for r in kept} == {("B", 1)}


def test_records_are_typed_whatever_the_key_order(spark):
    plain = body([R])
    escaped = '[{"total":1},[{"value":1.0,"date":"2020","countryiso3code":"AAA","country":{"value":"C\\u00f4te","id":"X"},' \
              '"indicator":{"value":"I","id":"SP.POP.TOTL"},"extra":5}]]'
    pages = page_frame(spark, [("S", 1, 200, plain), ("T", 1, 200, escaped)])
    rows = {r.series: r for r in page_ops.surviving_records(pages).collect()}
    assert rows["S"].value == 1.0 and rows["S"].decimal == 0 and rows["S"].indicator.id == "SP.POP.TOTL"
    assert rows["T"].country.value == "Côte" and rows["T"].unit is None


def test_reconcile(spark):
    pages = page_frame(spark, [
        ("A", 1, 200, body([R, R], total=3, pages=2)),
        ("A", 2, 200, body([R], total=3, pages=2, page=2)),
        ("B", 1, 200, body([R], total=5)),
        ("C", 1, 200, '[{"total":null},[{"a":1}]]'),
        ("D", 1, None, None),
    ])
    got = {r.series: (r.failed, r.valid_pages, r.records_received, r.announced_total, r.mismatch)
           for r in page_ops.reconcile_counts(pages).collect()}
    assert got == {
        "A": (False, 2, 3, 3, False),
        "B": (False, 1, 1, 5, True),
        "C": (False, 1, 1, None, False),
        "D": (True, 0, 0, None, False),
    }


def test_no_records_fails_the_load(spark):
    from tests.builders import raw_frame

    pages = page_frame(spark, [("A", 1, 500, "x"), ("B", 1, 200, '[{"total":0},[]]')])
    with pytest.raises(ingest.NoRecords):
        ingest.ingest_batch(pages, raw_frame(spark), __import__("datetime").datetime(2025, 1, 1))


def test_body_must_be_one_json_value(spark):
    from pyspark.sql import functions as F

    from panelspark.sources.pages import page_error

    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    good = '[{"total": null, "total": 1}, []]'
    bodies = [good, good + " <html>", good + good, "", "1", good + ",2", '[{"total":1},[]],7]', "5,6]", "1} x", '1,"b":2',
              "1},0] x", "[1"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    errors = {r["i"]: r["e"] for r in rows.select("i", page_error(F.lit(200), F.col("b")).alias("e")).collect()}
    assert errors == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: "wrong_shape"} | dict.fromkeys(range(5, 12), "not_json")


def test_every_series_is_asked_and_later_pages_once(spark):
    from datetime import datetime

    from panelspark.schema import PAGE_SCHEMA
    from panelspark.sources import fetch

    first = '[{"pages": 2, "total": 1}, []]'
    saved = spark.createDataFrame(
        [(s, p, 200, first, datetime(2025, 1, 1)) for s, p in [("A", 1), ("A", 1), ("A", 2), ("B", 1), ("B", 2)]],
        PAGE_SCHEMA)
    series = spark.createDataFrame([("A", True), ("B", False)], "series_code string, active boolean")
    got = fetch.fetch_all_pages(fetch.page_requests(series), fetch.SavedPages(saved))
    assert sorted((r["series"], r["page"]) for r in got.collect()) == [
        ("A", 1), ("A", 1), ("A", 2), ("B", 1), ("B", 2)]
