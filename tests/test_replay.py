"""The load replay against a plain-Python simulation of the windowed loader."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta, timezone

from panelspark.plans.replay import replay_loads
from panelspark.schema import RAW_SCHEMA
from panelspark.sources import loads
from tests.builders import B1, B2, raw_frame

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def rec(i, v):
    # Made-up records: five keys whose values cycle, so old values come back.
    return (("SP.POP.TOTL", "Pop"), ("X", "Name"), f"C{i:02d}", "2020", float(v), "", "", 0)


def test_replay_matches_simulation(spark):
    loads = []
    for load in range(6):
        batch = [rec(i, (load + i) % 3) for i in range(5)] + [rec(0, load % 3)]
        loads.append(batch)
    rows = [r + (f"{hash((r, n)) & 0xffff:064x}", T0 + timedelta(days=n)) for n, b in enumerate(loads) for r in b]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    window = 4

    log: list[tuple] = []  # (record, row_hash, load)
    expected = []
    for n, batch in enumerate(loads):
        newest = sorted(log, key=lambda x: (-x[2], x[1]))[:window]
        known = {x[0] for x in newest}
        added = [(r, h, n) for r, h, t in [(r[:8], r[8], n) for r in rows if r[9] == T0 + timedelta(days=n)]
                 if r not in known]
        earlier = {x[0] for x in log}
        reinserted = sum(1 for r, _, _ in added if r in earlier)
        log += added
        expected.append((len(batch), len(added), reinserted, len(log)))

    folder = os.path.join(tempfile.mkdtemp(prefix="replay-"), "raw")
    got = replay_loads(spark, raw, folder, window).orderBy("load_at").collect()
    assert [(r.batch_rows, r.appended, r.reinserted_duplicates, r.log_rows) for r in got] == expected


def test_each_step_opens_only_its_own_load(spark, monkeypatch):
    opened, read = [], loads.read_loads
    monkeypatch.setattr(loads, "read_loads", lambda *a, **k: opened.append(k.get("load")) or read(*a, **k))
    replay_loads(spark, raw_frame(spark), os.path.join(tempfile.mkdtemp(prefix="replay-"), "raw"), window=4)
    assert opened == [None, *(round(moment.timestamp() * 1_000_000) for moment in (B1, B2))]
