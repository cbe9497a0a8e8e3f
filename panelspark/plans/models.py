"""The published models: staging, wide panel, star schema and feature table.

Each function maps input DataFrames to one model. Order matters and is kept
on purpose: the newest version is chosen before any value filter (a newer NULL
hides an older number), the period filter runs before the lag, and the
GDP-per-head filter runs after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark import catalog
from panelspark.functions import year_as_long
from panelspark.operators import clean, history, panel, star
from panelspark.operators.quality import Check
from panelspark.schema import RAW_KEY, STAGING_COLUMNS


def staging_long(raw: DataFrame) -> DataFrame:
    """Latest version per (country code, year text, indicator id), newest
    inserted_at first and greater row_hash on ties; then invalid keys dropped,
    fields flattened and the year cast to an integer.

    The key filter only reads key columns, so Catalyst moves it below the
    window and into the Parquet scan; the result is the same either way.
    """
    return typed_observations(clean.latest_per_key(raw, RAW_KEY, ["inserted_at", "row_hash"]))


def typed_observations(latest: DataFrame, *others: str) -> DataFrame:
    """Raw rows with a valid key, flattened and typed, with the ``others`` columns first."""
    return clean.flatten(
        clean.valid_keys(latest),
        [
            *[(name, name, None) for name in others],
            ("pays_code", "countryiso3code", None),
            ("pays_nom", "country.value", None),
            ("annee", year_as_long("date"), None),
            ("indicateur_code", "indicator.id", None),
            ("indicateur_nom", "indicator.value", None),
            ("valeur", "value", None),
        ],
    )


def wide_panel(stg: DataFrame, *others: str) -> DataFrame:
    """One row per (pays_code, annee) with one column per catalogue indicator;
    ``others`` are key columns that keep several panels apart."""
    wide = panel.pivot_wide(
        stg,
        keys=[*others, "pays_code", "annee"],
        name_col="indicateur_code",
        value_col="valeur",
        columns=catalog.WIDE_COLUMNS,
        labels=["pays_nom"],
    )
    return wide.select(*others, "pays_code", "pays_nom", "annee", *catalog.MEASURES)


def dim_country(stg: DataFrame) -> DataFrame:
    return star.dimension(
        stg,
        key="pays_code",
        key_id="pays_id",
        key_out="countryiso3code",
        labels=[("pays_nom", "country_name")],
        placeholders=[("region", "string"), ("income_level", "string")],
    )


def dim_year(stg: DataFrame) -> DataFrame:
    return star.dimension(stg, key="annee", key_id="annee_id")


def repaired_categories(categories: DataFrame) -> DataFrame:
    """One row per indicator code with its least accepted category; codes without
    one are left out."""
    return categories.where(F.col("categorie").isin(*catalog.CATEGORIES)).groupBy("indicator_code").agg(
        F.min("categorie").alias("categorie"))


def dim_indicator(stg: DataFrame, categories: DataFrame) -> DataFrame:
    dims = star.dimension(
        stg,
        key="indicateur_code",
        key_id="indicateur_id",
        key_out="indicator_code",
        labels=[("indicateur_nom", "indicator_name")],
    )
    return star.enrich(
        dims, categories, "indicator_code", "indicator_code", "categorie", catalog.DEFAULT_CATEGORY
    ).select("indicateur_id", "indicator_code", "indicator_name", "categorie")


def fact_values(stg: DataFrame) -> DataFrame:
    return star.fact(
        stg,
        keys=[("pays_code", "pays_id"), ("annee", "annee_id"), ("indicateur_code", "indicateur_id")],
        measure="valeur",
    )


def ml_features(wide: DataFrame, *others: str) -> DataFrame:
    lo, hi = catalog.FEATURE_PERIOD
    df = panel.filter_period(wide, "annee", lo, hi)
    df = panel.with_lag(df, "PIB_par_habitant", [*others, "pays_code"], "annee", "PIB_par_habitant_n1")
    df = panel.with_growth(df, "PIB_par_habitant", "PIB_par_habitant_n1", "croissance_pib_hab_pct")
    ratios = [(F.col(src) / F.lit(100)).alias(out) for out, src in catalog.FEATURE_RATIOS]
    return df.where(F.col("PIB_par_habitant").isNotNull()).select(
        *others,
        "pays_code",
        "pays_nom",
        "annee",
        *catalog.FEATURE_MEASURES,
        *ratios,
        "PIB_par_habitant_n1",
        "croissance_pib_hab_pct",
    )


def training_vintages(raw: DataFrame) -> DataFrame:
    """A training set free of hindsight: for each year end, every country's newest
    feature row as published by then, and next year's GDP per head as it stands today
    (``target``, NULL for the rows to predict)."""
    known = typed_observations(history.vintages(raw, RAW_KEY), "known_at")
    features = ml_features(wide_panel(known, "known_at"), "known_at")
    newest = clean.latest_per_key(features, ["known_at", "pays_code"], ["annee"])
    today = wide_panel(staging_long(raw)).select(
        F.col("pays_code").alias("_code"), (F.col("annee") - 1).alias("_year"), F.col("PIB_par_habitant").alias("target"))
    return newest.join(today, (F.col("pays_code") == F.col("_code")) & (F.col("annee") == F.col("_year")), "left").drop("_code", "_year")


def _nn(table: str, *cols: str) -> list[Check]:
    return [Check(table, "not_null", (c,)) for c in cols]


def _uq(table: str, *cols: str) -> list[Check]:
    return [Check(table, "unique", (c,)) for c in cols]


# The 27 declared tests of the published tables.
DECLARED_CHECKS: list[Check] = [
    *_nn("stg_indicateurs", "pays_code", "annee", "indicateur_code"),
    *_nn("int_indicateurs", "pays_code", "annee"),
    *_nn("dim_annee", "annee_id", "annee"),
    *_uq("dim_annee", "annee_id", "annee"),
    *_nn("dim_pays", "pays_id", "countryiso3code", "country_name"),
    *_uq("dim_pays", "pays_id", "countryiso3code"),
    *_nn("dim_indicateur", "indicateur_id", "indicator_code"),
    *_uq("dim_indicateur", "indicateur_id", "indicator_code"),
    Check("dim_indicateur", "accepted_values", ("categorie",), accepted=tuple(catalog.CATEGORIES)),
    *_nn("fact_valeurs", "pays_id", "annee_id", "indicateur_id", "valeur"),
    Check("fact_valeurs", "unique_combination", ("pays_id", "annee_id", "indicateur_id")),
    Check("fact_valeurs", "relationships", ("pays_id",), parent="dim_pays", parent_column="pays_id"),
    Check("fact_valeurs", "relationships", ("annee_id",), parent="dim_annee", parent_column="annee_id"),
    Check("fact_valeurs", "relationships", ("indicateur_id",), parent="dim_indicateur",
          parent_column="indicateur_id"),
]


def build_models(raw: DataFrame, categories: DataFrame) -> dict[str, DataFrame]:
    """All seven models, keyed by their published names, as lazy frames."""
    stg = staging_long(raw)
    wide = wide_panel(stg)
    return {
        "stg_indicateurs": stg,
        "int_indicateurs": wide,
        "dim_pays": dim_country(stg),
        "dim_annee": dim_year(stg),
        "dim_indicateur": dim_indicator(stg, categories),
        "fact_valeurs": fact_values(stg),
        "fct_indicateurs_ml": ml_features(wide),
    }


MODEL_ORDER = [
    "stg_indicateurs",
    "int_indicateurs",
    "dim_pays",
    "dim_annee",
    "dim_indicateur",
    "fact_valeurs",
    "fct_indicateurs_ml",
]

__all__ = [
    "DECLARED_CHECKS",
    "MODEL_ORDER",
    "STAGING_COLUMNS",
    "build_models",
    "dim_country",
    "dim_indicator",
    "dim_year",
    "fact_values",
    "ml_features",
    "staging_long",
    "wide_panel",
]
