"""Published models on the golden input: ordering rules, keys and features."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelspark.plans import models
from tests.builders import raw_frame, seed_frame


@pytest.fixture(scope="module")
def built(spark):
    return models.build_models(raw_frame(spark), seed_frame(spark))


def test_row_counts(built):
    counts = {name: df.count() for name, df in built.items()}
    assert counts == {
        "stg_indicateurs": 14,
        "int_indicateurs": 11,
        "dim_pays": 3,
        "dim_annee": 11,
        "dim_indicateur": 6,
        "fact_valeurs": 12,
        "fct_indicateurs_ml": 6,
    }


def test_newest_version_wins_even_when_null(built):
    stg = {(r.pays_code, r.annee, r.indicateur_code): r.valeur for r in built["stg_indicateurs"].collect()}
    assert stg[("AAA", 2001, "NY.GDP.PCAP.CD")] == 125.0
    assert stg[("AAA", 2002, "NY.GDP.PCAP.CD")] is None


def test_feature_rows(built):
    rows = {
        (r.pays_code, r.annee): (
            r.PIB_par_habitant, r.Chomage, r.part_sante_pib, r.part_education_pib,
            r.PIB_par_habitant_n1, r.croissance_pib_hab_pct,
        )
        for r in built["fct_indicateurs_ml"].collect()
    }
    assert rows == {
        ("AAA", 2000): (100.0, None, None, None, None, None),
        ("AAA", 2001): (125.0, None, 0.125, 0.05, 100.0, 25.0),
        ("AAA", 2003): (150.0, None, None, None, None, None),
        ("AAA", 2005): (75.0, None, None, None, 150.0, -50.0),
        ("BBB", 2022): (0.0, None, None, None, None, None),
        ("BBB", 2023): (50.0, 7.5, None, None, 0.0, None),
    }


def test_surrogate_keys(built):
    pays = {r.countryiso3code: r.pays_id for r in built["dim_pays"].collect()}
    years = {r.annee: r.annee_id for r in built["dim_annee"].collect()}
    inds = {r.indicator_code: r.indicateur_id for r in built["dim_indicateur"].collect()}
    assert pays["AAA"] == "e1faffb3e614e6c2fba74296962386b7"
    assert years[2000] == "08f90c1a417155361a5c4b8d297e0d78"
    assert inds["NY.GDP.PCAP.CD"] == "6d20e3d9dfbe271b8d3a3e1b18e3824d"


def test_default_category(built):
    cats = {r.indicator_code: r.categorie for r in built["dim_indicateur"].collect()}
    assert cats["SL.UEM.TOTL.ZS"] == "non_classe"
    assert cats["XX.UNLISTED"] == "non_classe"
    assert cats["NY.GDP.PCAP.CD"] == "economie"


def test_result_does_not_depend_on_partitioning(spark, built):
    shuffled = raw_frame(spark).repartition(7, F.rand(3))
    again = models.ml_features(models.wide_panel(models.staging_long(shuffled)))
    assert sorted(again.collect()) == sorted(built["fct_indicateurs_ml"].collect())


def test_non_integer_year_fails(spark):
    from tests.builders import B1, raw_row

    bad = raw_frame(spark, [raw_row("AAA", "Alpha", "2020Q1", "NY.GDP.PCAP.CD", 1.0, B1)])
    with pytest.raises(Exception):
        models.staging_long(bad).collect()


def test_declared_checks_pass_on_golden(built):
    from panelspark.operators.quality import evaluate

    report = evaluate(built, models.DECLARED_CHECKS).collect()
    assert len(report) == 27
    assert all(r.passed for r in report), [r for r in report if not r.passed]
