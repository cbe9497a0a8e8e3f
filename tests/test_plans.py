"""Physical plans of the core models stay JVM-side and distributed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from panelspark import runners
from panelspark.plans import analysis, jobs, models
from panelspark.schema import RECORD_FIELDS
from panelspark.session import materialize
from tests.builders import B1, B2, raw_frame
from tests.compare import same_rows


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, d: runners._staging(spark, d),
        lambda spark, d: models.wide_panel(runners._staging(spark, d)),
        lambda spark, d: runners._features(spark, d),
        lambda spark, d: runners.revision_changes(spark, d),
        lambda spark, d: runners.top_countries_by_indicator(spark, d),
    ],
)
def test_no_python_and_no_single_partition(spark, sf0001, build):
    plan = physical(build(spark, sf0001))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_key_filter_reaches_the_scan(spark, sf0001):
    plan = physical(runners._staging(spark, sf0001))
    assert "PushedFilters: [IsNotNull(countryiso3code), Not(EqualTo(countryiso3code,)), IsNotNull(date)]" in plan


def test_newest_version_is_limited_before_the_shuffle(spark, sf0001):
    plan = physical(runners._staging(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_fetched_records_are_never_broadcast(spark):
    raw = materialize(raw_frame(spark))  # stored, so that Spark knows how small it is
    reverts = analysis.missed_reverts(raw.select(*RECORD_FIELDS), raw)
    assert "Broadcast" not in physical(reverts)
    # The golden log replaces two observations; a fetch of the old values isn't taken over.
    assert sorted((r.annee, r.latest_value, r.fetched_value) for r in reverts.fillna(-1.0).collect()) == [
        (2001, 125.0, 140.0), (2002, -1.0, 130.0)]


@pytest.mark.parametrize("query", [runners.check_relationships, runners.star_join_report, runners.label_conflicts])
def test_newest_versions_are_chosen_once(spark, sf0001, query):
    assert "Window" not in physical(query(spark, sf0001))


def test_a_merge_in_load_order_shuffles_no_stamps(spark):
    raw = raw_frame(spark)
    table = os.path.join(tempfile.mkdtemp(prefix="staging-"), "table")
    for part, moment in enumerate((B1, B2)):
        jobs.merge_into_staging(raw.where(F.col("inserted_at") == F.lit(moment)), table, part)
    merged = jobs.read_staging_table(spark, table)
    assert "_row_hash" not in physical(merged)
    assert same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in models.staging_long(raw).collect()])[0]
