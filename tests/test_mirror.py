"""The mirrored table follows a fetch: revisions, reverts and withdrawals."""

from __future__ import annotations

import math
import tempfile

import pytest

from panelspark import runners
from panelspark.plans import mirror, models
from panelspark.sources import sinks
from tests.builders import B1, B2, body, page_frame, raw_frame, raw_row, record


def values(frame):
    return {(r.pays_code, r.annee, r.indicateur_code): r.valeur for r in frame.collect()}


def test_a_fetch_is_applied_once(spark):
    folder = tempfile.mkdtemp(prefix="mirror-")
    stored = [raw_row("AAA", "Alpha", str(year), series, value, B1) for series in ("FULL", "SHORT", "BAD", "OTHER")
              for year, value in ((2001, 1.0), (2002, 2.0), (2003, 3.0), (2004, 4.0), (2005, None))]
    stored.append(raw_row("AAA", "Alpha", "2001", "FULL", 9.0, B2))  # to be reverted to 1.0
    mirror.start_mirror(models.staging_long(raw_frame(spark, stored)), folder)
    full = [record("AAA", "2001", "FULL", 1.0), record("AAA", "2002", "FULL", None), record("AAA", "2006", "FULL", 6.0),
            record("AAA", "2004", "FULL", 7.0), record("AAA", "2004", "FULL", 8.0),
            record("BBB", "2004", "FULL", 7.0), record("BBB", "2004", "FULL", None)]
    pages = page_frame(spark, [
        ("FULL", 1, 200, body(full)),
        ("SHORT", 1, 200, body([record("AAA", "2001", "SHORT", 5.0)], total=3)),
        ("BAD", 1, 200, body([record("AAA", "2001", "BAD", 5.0)], pages=2)), ("BAD", 2, 500, "down")])
    before = values(mirror.read_mirror(spark, folder))
    want = before | {("AAA", 2001, "FULL"): 1.0, ("AAA", 2002, "FULL"): None, ("AAA", 2006, "FULL"): 6.0,
                     ("AAA", 2001, "SHORT"): 5.0}
    del want["AAA", 2003, "FULL"], want["AAA", 2005, "FULL"]
    for run in (1, 2):
        mirror.apply_fetch(pages, folder, run)
        assert values(mirror.read_mirror(spark, folder)) == want
    assert values(sinks.read_parts(spark, folder + "/removed")) == {("AAA", 2003, "FULL"): 3.0, ("AAA", 2005, "FULL"): None}
    changes = sinks.read_parts(spark, folder + "/observations").where("part > 0").select("part").collect()
    assert [r.part for r in changes] == [1] * 6
    conflicts = sinks.read_parts(spark, folder + "/conflicts").where("part = 1").collect()
    assert sorted((r.countryiso3code, r.value or 0) for r in conflicts) == [("AAA", 7), ("AAA", 8), ("BBB", 0), ("BBB", 7)]


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_it_applies_the_reported_difference(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    want = values(runners.staging_long(spark, folder))
    whole = {r.series for r in runners.reconcile_counts(spark, folder).collect()
             if not r.failed and r.announced_total is not None and not r.mismatch}
    statuses = set()
    for r in runners.load_delta(spark, folder).collect():
        key = (r.pays_code, r.annee, r.indicateur_code)
        statuses.add(r.status)
        if r.status in ("new", "changed"):
            want[key] = r.new_value
        elif r.status == "missing" and r.indicateur_code in whole:
            del want[key]
    got = values(runners.mirror_source(spark, folder))
    same = lambda a, b: a == b or a is not None and b is not None and math.isnan(a) and math.isnan(b)
    assert got.keys() == want.keys() and all(same(got[k], want[k]) for k in got)
    assert {"new", "changed", "unchanged", "missing"} <= statuses
