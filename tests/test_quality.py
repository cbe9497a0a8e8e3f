"""Each kind of check finds a planted defect on the golden tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelspark.operators import quality
from panelspark.plans import models
from tests.builders import raw_frame, seed_frame


@pytest.fixture(scope="module")
def built(spark):
    return {k: v.cache() for k, v in models.build_models(raw_frame(spark), seed_frame(spark)).items()}


def failures(tables):
    report = quality.evaluate(tables, models.DECLARED_CHECKS).collect()
    return {(r.table_name, r.check_name, r.column_names): r.failures for r in report if r.failures}


def test_null_name(built):
    t = dict(built)
    t["dim_pays"] = built["dim_pays"].withColumn(
        "country_name", F.when(F.col("countryiso3code") == "AAA", None).otherwise(F.col("country_name"))
    )
    assert failures(t) == {("dim_pays", "not_null", "country_name"): 1}


def test_repeated_year(built):
    t = dict(built)
    extra = built["dim_annee"].where(F.col("annee") == 2000)
    t["dim_annee"] = built["dim_annee"].unionByName(extra).unionByName(extra)
    assert failures(t) == {("dim_annee", "unique", "annee_id"): 1, ("dim_annee", "unique", "annee"): 1}


def test_category_outside_list(built):
    t = dict(built)
    t["dim_indicateur"] = built["dim_indicateur"].withColumn(
        "categorie",
        F.when(F.col("indicator_code") == "SP.POP.TOTL", "autre")
        .when(F.col("indicator_code") == "XX.UNLISTED", None)
        .otherwise(F.col("categorie")),
    )
    assert failures(t) == {("dim_indicateur", "accepted_values", "categorie"): 1}


def test_missing_parent(built):
    t = dict(built)
    t["dim_pays"] = built["dim_pays"].where(F.col("countryiso3code") != "BBB")
    assert failures(t) == {("fact_valeurs", "relationships", "pays_id"): 4}


def test_repeated_fact(built):
    t = dict(built)
    t["fact_valeurs"] = built["fact_valeurs"].unionByName(built["fact_valeurs"].limit(1))
    assert failures(t) == {("fact_valeurs", "unique_combination", "pays_id,annee_id,indicateur_id"): 1}


def test_orphans_ignore_null_keys(spark):
    child = spark.createDataFrame([(None,), ("a",), ("b",)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in quality.find_orphans(child, "k", parent, "k").collect()] == ["b"]
