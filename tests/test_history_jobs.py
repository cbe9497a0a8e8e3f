"""Taking back a load, vintages of the feature table, suspects and regional totals."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from panelspark.operators import stats
from panelspark.plans import countries, models, rollback
from panelspark.sources import loads
from tests.builders import B1, B2, GOLDEN, page_frame, raw_frame
from tests.compare import same_rows


def micros(moment):
    return round(moment.timestamp() * 1_000_000)


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_a_load_is_taken_out_once_and_its_rows_are_kept(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="rollback-")
    raw = raw_frame(spark)
    rollback.store(raw, folder)
    # A stop before the last step leaves the log as it was; the next run goes on.
    with monkeypatch.context() as stopped:
        stopped.setattr(loads, "withdraw_load", lambda *_: None)
        first = rows(rollback.take_out(spark, folder, micros(B2)))
    assert rows(rollback.take_out(spark, folder, micros(B2))) == first
    assert sorted(first) == [("AAA", 2001, "NY.GDP.PCAP.CD", "restored", 125.0, 140.0),
                             ("AAA", 2002, "NY.GDP.PCAP.CD", "restored", None, 130.0)]
    want = models.staging_long(raw.where(F.col("inserted_at") == F.lit(B1)))
    for _ in range(2):
        assert same_rows(rows(rollback.read_staging(spark, folder)), rows(want))[0]
        assert rollback.take_out(spark, folder, micros(B2)).isEmpty()
    assert spark.read.parquet(folder + "/removed_loads").count() == 2
    log = loads.read_loads(spark, folder + "/log")
    assert log.count() == len(GOLDEN) - 2

    gone = rollback.take_out(spark, folder, micros(B1))
    assert {r.change for r in gone.collect()} == {"removed"} and rollback.read_staging(spark, folder).isEmpty()


def test_one_load_or_a_past_state_opens_only_its_partitions(spark):
    log = os.path.join(tempfile.mkdtemp(prefix="loads-"), "log")
    loads.append_loads(raw_frame(spark), log)
    for frame, many in ((loads.read_loads(spark, log, load=micros(B2)), 2), (loads.read_loads(spark, log, until=B1), 17)):
        assert frame.count() == many
        assert len({os.path.dirname(name) for name in frame.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}) == 1
        assert "PartitionFilters: [isnotnull(load" in frame._jdf.queryExecution().executedPlan().toString()


def test_suspects_break_out_of_their_own_series(spark):
    values = {"steady": [1, 2, 3, 4, 5, 6], "unit": [1, 2, 3000, 4, 5, 6], "zero": [50, 51, 0, 52, 53, 54],
              "flat": [7, 7, 7, 7.1, 7, 7], "ends": [900, 2, 3, 4, 5, 900], "gap": [1, None, float("nan"), 2000, 2, 3]}
    frame = spark.createDataFrame([("AAA", 2000 + i, name, None if v is None else float(v))
                                   for name, series in values.items() for i, v in enumerate(series)],
                                  "pays_code string, annee long, indicateur_code string, valeur double")
    found = stats.suspects(frame, ["pays_code", "indicateur_code"], "annee", "valeur").collect()
    assert {(r.indicateur_code, r.annee, r.distance) for r in found} == {
        ("unit", 2002, 2996.0), ("zero", 2002, 51.0), ("flat", 2003, 7.1 - 7)}


def test_regions_come_from_the_saved_country_list(spark):
    listed = [{"id": "AAA", "region": {"value": "North"}, "incomeLevel": {"value": "High"}},
              {"id": "SUM", "region": {"value": "Aggregates"}, "incomeLevel": {"value": "Aggregates"}}]
    pages = page_frame(spark, [("country", 1, 200, json.dumps([{"total": 2}, listed]))])
    dim = spark.createDataFrame([("1", c, c, None, None) for c in ("AAA", "SUM", "NEW")],
                                "pays_id string, countryiso3code string, country_name string, region string, income_level string")
    filled = countries.fill_places(dim, countries.country_list(pages))
    assert {r.countryiso3code: (r.region, r.income_level) for r in filled.collect()} == {
        "AAA": ("North", "High"), "SUM": ("Aggregates", "Aggregates"), "NEW": (None, None)}
    wide = spark.createDataFrame([("AAA", 2001, 6.0, 3.0), ("AAA", 2002, 6.0, None), ("AAA", 2003, 0.0, 0.0),
                                  ("SUM", 2001, 9.0, 9.0), ("NEW", 2001, 1.0, 2.0)],
                                 "pays_code string, annee long, PIB double, Population double")
    assert sorted(rows(countries.regional_accounts(wide, filled)), key=str) == [
        ("North", "High", 2001, 1, 6.0, 3.0, 2.0), ("North", "High", 2003, 1, 0.0, 0.0, None), (None, None, 2001, 1, 1.0, 2.0, 0.5)]
