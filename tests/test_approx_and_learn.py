"""Approximate statistics against exact brute force; models against numpy
and against made-up data with a known answer."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark import runners
from panelspark.operators import learn
from panelspark.plans import models
from panelspark.sources.tables import read_raw, table_path


@pytest.fixture(scope="module")
def stg_rows(spark, sf001):
    return models.staging_long(read_raw(spark, table_path(sf001, "raw_observations"))).collect()


def test_quantiles_within_rank_tolerance(spark, sf001, stg_rows):
    groups: dict = {}
    for r in stg_rows:
        if r.valeur is not None and not math.isnan(r.valeur):
            groups.setdefault((r.indicateur_code, r.annee), []).append(r.valeur)
    got = runners.approx_value_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.indicateur_code, r.annee)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target, tol = math.ceil(q * n), max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(p - target) <= tol for p in positions), (r, q)


def test_distinct_countries(spark, sf001, stg_rows):
    exact: dict = {}
    rows: dict = {}
    for r in stg_rows:
        if r.valeur is not None:
            exact.setdefault(r.indicateur_code, set()).add(r.pays_code)
            rows[r.indicateur_code] = rows.get(r.indicateur_code, 0) + 1
    got = {r.indicateur_code: (r.rows, r.countries) for r in runners.approx_distinct_countries(spark, sf001).collect()}
    assert set(got) == set(exact)
    for code, (n, c) in got.items():
        assert n == rows[code]
        truth = len(exact[code])
        assert c == truth if truth < 100 else abs(c - truth) <= 0.05 * truth


def test_regression_matches_numpy(spark, sf001):
    features = runners._features(spark, sf001)
    got = {r.term: r for r in runners.growth_regression(spark, sf001).collect()}
    cols = ["croissance_pib_hab_pct", "Inflation", "Chomage"]
    data = np.array([[r[c] for c in cols] for r in features.select(*cols).collect()
                     if all(r[c] is not None and math.isfinite(r[c]) for c in cols)])
    x = np.column_stack([np.ones(len(data)), data[:, 1], data[:, 2]])
    beta, *_ = np.linalg.lstsq(x, data[:, 0], rcond=None)
    resid = data[:, 0] - x @ beta
    r2 = 1 - resid @ resid / ((data[:, 0] - data[:, 0].mean()) ** 2).sum()
    for term, b in zip(["intercept", "Inflation", "Chomage"], beta):
        assert got[term].coefficient == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[term].n_rows == len(data)
        assert got[term].r2 == pytest.approx(r2, rel=1e-6)


def test_regression_needs_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 3.0, 4.0)], "y double, a double, b double")
    with pytest.raises(learn.SingularFit):
        learn.ols(df, "y", ["a", "b"])


def test_forecast_recovers_known_growth(spark):
    # Made-up countries whose GDP per head grows 3% a year; hold out the last year.
    rows = []
    for c in range(6):
        v = 1000.0 * (c + 1)
        prev = None
        for year in range(2000, 2013):
            rows.append((f"C{c}", f"Country {c}", year, v, prev))
            prev, v = v, v * 1.03
    df = spark.createDataFrame(rows, "pays_code string, pays_nom string, annee long, "
                                     "PIB_par_habitant double, PIB_par_habitant_n1 double")
    train = df.where(F.col("annee") < 2012)
    out = {r.pays_code: r for r in learn.forecast(train).collect()}
    held = {r.pays_code: r.PIB_par_habitant for r in df.where(F.col("annee") == 2012).collect()}
    for code, r in out.items():
        assert r.forecast_year == 2012
        assert r.forecast == pytest.approx(held[code], rel=1e-3)


def test_clusters_separate_distinct_profiles(spark):
    # Made-up feature rows: two groups of countries with very different profiles.
    rows = []
    for c in range(10):
        rich = c < 5
        for year in range(2014, 2020):
            rows.append((f"C{c}", f"Country {c}", year, 40000.0 + c if rich else 800.0 + c,
                         80.0 if rich else 55.0, 100.0 if rich else 30.0, 99.0 if rich else 50.0,
                         5.0, 2.0 if rich else 9.0))
    df = spark.createDataFrame(rows, "pays_code string, pays_nom string, annee long, PIB_par_habitant double, "
                                     "Esperance_vie double, Acces_electricite double, Alphabetisation_adultes double, "
                                     "Chomage double, Inflation double")
    got = {r.pays_code: r.cluster for r in learn.cluster_countries(df, k=2).collect()}
    assert len(got) == 10
    assert len({got[f"C{c}"] for c in range(5)}) == 1
    assert len({got[f"C{c}"] for c in range(5, 10)}) == 1
    assert got["C0"] != got["C9"]
