"""Releases into one warehouse, and the reports added on top of the models."""

from __future__ import annotations

import os
import tempfile

import pytest

from panelspark.operators import quality, stats
from panelspark.operators.quality import CheckFailed
from panelspark.plans import jobs
from panelspark.sources import pages, sinks
from tests.builders import B2, SEED, body, page_frame, raw_frame, record, seed_frame

STAGING = "pays_code string, annee bigint, indicateur_code string, valeur double"


def test_a_failed_release_keeps_the_last_good_tables(spark):
    warehouse = tempfile.mkdtemp(prefix="warehouse-")
    raw, good = raw_frame(spark), seed_frame(spark)
    jobs.release(raw, good, warehouse)
    before = sinks.read_current(spark, warehouse, "dim_indicateur").collect()
    # A repeated code gives two rows with one id, and the category is miscased.
    repeated = seed_frame(spark, [*SEED, ("SP.POP.TOTL", "Sante")])
    with pytest.raises(CheckFailed, match="dim_indicateur"):
        jobs.release(raw, repeated, warehouse)
    assert sinks.read_current(spark, warehouse, "dim_indicateur").collect() == before
    assert sinks.read_current(spark, warehouse + "/quality_report").where("NOT passed").count() == 3

    report = jobs.release_in_turn([(raw, repeated), (raw, good)], tempfile.mkdtemp(prefix="warehouse-")).collect()
    assert {(r.release, r.failed_checks, r.published) for r in report} == {(1, 3, False), (2, 0, True)}
    assert all((r.readable_rows is None) == (r.release == 1) for r in report) and len(report) == 10


def test_missing_years_lie_on_the_line(spark):
    rows = [("A", 2000, None, 0.0), ("A", 2002, None, None), ("A", 2004, None, 8.0), ("A", 2005, None, 1.0),
            ("A", 2006, None, float("nan")), ("B", 1999, "X", 5.0), ("C", 1999, "X", None)]
    got = stats.interpolate(spark.createDataFrame(rows, STAGING), ["pays_code", "indicateur_code"], "annee", "valeur")
    assert sorted((r.pays_code, r.annee, r.valeur, r.filled) for r in got.collect()) == [
        ("A", 2000, 0.0, False), ("A", 2001, 2.0, True), ("A", 2002, 4.0, True), ("A", 2003, 6.0, True),
        ("A", 2004, 8.0, False), ("A", 2005, 1.0, False), ("B", 1999, 5.0, False)]


def test_correlations_of_shared_points(spark):
    rows = [("A", y, c, v) for y, x in enumerate([1.0, 2.0, 4.0])
            for c, v in [("x", x), ("y", -3e6 * x), ("flat", 0.1), (None, 1.0)]] + [("B", 1, "alone", 1.0)]
    got = stats.correlations(spark.createDataFrame(rows, STAGING), "indicateur_code", ["pays_code", "annee"], "valeur")
    found = {(r.code_a, r.code_b): (r.n, r.correlation) for r in got.collect()}
    assert found == {("flat", "x"): (3, None), ("flat", "y"): (3, None), ("x", "y"): (3, pytest.approx(-1.0))}


def test_lacking_pages_come_in_runs(spark):
    def page(series, number, pages_, status=200):
        return (series, number, status, body([record("AAA", "2001", series, 1.0)], pages=pages_, page=number))

    saved = page_frame(spark, [page("A", 2, 6), page("A", 5, "7"), page("A", 5, 6), page("A", 9, None),
                               page("B", 1, 1, 500), page("B", 1, 1), page("C", 1, 3, 500)])
    catalog = spark.createDataFrame([("D", True), ("E", False), ("B", True), ("A", None)],
                                    "series_code string, active boolean")
    got = sorted(tuple(r) for r in pages.lacking_pages(saved, catalog).collect())
    assert got == [("A", 1, 1, 1), ("A", 3, 4, 2), ("A", 6, 7, 2), ("C", 1, 1, 1), ("D", 1, 1, 1)]


def test_a_full_run_ends_in_failure_when_a_check_fails(spark):
    work = tempfile.mkdtemp(prefix="refresh-")
    log, target, warehouse = (os.path.join(work, name) for name in ("log", "appended", "warehouse"))
    raw_frame(spark).write.parquet(log)
    fetched = page_frame(spark, [("SP.POP.TOTL", 1, 200, body([record("AAA", "2001", "SP.POP.TOTL", 5.0)]))])
    run = lambda seed, **options: jobs.refresh(fetched, [log], target, seed, warehouse, B2, **options)
    good, miscased = seed_frame(spark), seed_frame(spark, [("SP.POP.TOTL", "Sante")])
    assert run(good).passed
    facts = sinks.read_current(spark, warehouse, "fact_valeurs").count()
    with pytest.raises(CheckFailed, match="categorie accepted_values"):
        run(miscased)
    assert not run(miscased, must_pass=False).passed
    assert sinks.read_current(spark, warehouse, "fact_valeurs").count() == facts
    assert spark.read.parquet(target).count() == 1


def test_a_report_can_fail_the_run(spark):
    checks = [quality.Check("t", "not_null", ("a",)), quality.Check("t", "unique", ("b",))]
    report = quality.evaluate({"t": spark.createDataFrame([(1, 2), (None, 3)], "a int, b int")}, checks)
    with pytest.raises(CheckFailed, match=r"^failed: t\.a not_null \(1\)$"):
        quality.require_passed(report)
    quality.require_passed(report.where("passed"))
