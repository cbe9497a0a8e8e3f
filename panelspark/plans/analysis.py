"""Reports over the models, the raw log and the pending fetch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.clean import latest_per_key, valid_key_condition, valid_keys
from panelspark.plans.ingest import same_record
from panelspark.schema import RAW_KEY, RECORD_FIELDS, STAGING_KEY
from panelspark.sources import pages as page_ops


def label_conflicts(stg: DataFrame) -> DataFrame:
    """Codes carrying two or more distinct non-NULL names, with the name the
    dimensions pick (the greatest)."""

    def one(kind: str, code: str, name: str) -> DataFrame:
        return (
            stg.where(F.col(name).isNotNull())
            .groupBy(F.col(code).alias("code"))
            .agg(F.count_distinct(name).alias("name_count"), F.max(name).alias("chosen_name"))
            .where(F.col("name_count") > 1)
            .select(F.lit(kind).alias("kind"), "code", "name_count", "chosen_name")
        )

    return one("country", "pays_code", "pays_nom").unionByName(
        one("indicator", "indicateur_code", "indicateur_nom")
    )


def category_coverage(stg: DataFrame, categories: DataFrame) -> DataFrame:
    """Codes of the data and of the lookup side by side."""
    in_data = (
        stg.where(F.col("indicateur_code").isNotNull())
        .select(F.col("indicateur_code").alias("code"))
        .distinct()
        .withColumn("in_data", F.lit(True))
    )
    lookup = (
        categories.where(F.col("indicator_code").isNotNull())
        .groupBy(F.col("indicator_code").alias("code"))
        .agg(F.count(F.lit(1)).alias("lookup_rows"), F.count_distinct("categorie").alias("categories"))
    )
    return in_data.join(lookup, "code", "full").select(
        "code",
        F.coalesce("in_data", F.lit(False)).alias("in_data"),
        F.coalesce("lookup_rows", F.lit(0)).cast("long").alias("lookup_rows"),
        F.coalesce("categories", F.lit(0)).cast("long").alias("categories"),
    )


def star_join_report(fact: DataFrame, dim_year: DataFrame, dim_indicator: DataFrame) -> DataFrame:
    """Facts per category and year with the number of countries reporting.

    Dimension rows are reduced to distinct (key, attribute) pairs first, so a
    repeated dimension row does not count a fact twice.
    """
    cats = dim_indicator.select("indicateur_id", "categorie").distinct()
    years = dim_year.select("annee_id", "annee").distinct()
    joined = fact.join(cats, "indicateur_id").join(years, "annee_id")
    return joined.groupBy("categorie", "annee").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("pays_id").alias("countries")
    )


def series_freshness(catalog_df: DataFrame, raw: DataFrame, pages: DataFrame) -> DataFrame:
    """Per catalogue series: raw rows, last load, fetched pages and fetch outcome."""
    raw_stats = raw.groupBy(F.col("indicator.id").alias("series_code")).agg(
        F.count(F.lit(1)).alias("raw_rows"), F.max("inserted_at").alias("last_loaded_at")
    )
    page_stats = page_ops.validate_pages(pages).groupBy(F.col("series").alias("series_code")).agg(
        F.count(F.lit(1)).alias("fetched_pages"),
        F.bool_or(F.col("error").isNotNull()).alias("fetch_failed"),
    )
    return (
        catalog_df.select("series_code", "active")
        .join(raw_stats, "series_code", "left")
        .join(page_stats, "series_code", "left")
        .select(
            "series_code",
            "active",
            F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
            "last_loaded_at",
            F.coalesce("fetched_pages", F.lit(0)).cast("long").alias("fetched_pages"),
            F.coalesce("fetch_failed", F.lit(False)).alias("fetch_failed"),
        )
    )


def _join_keys(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the staging key; a missing indicator id equals a missing one.

    Both sides grow with the log. Decoded page records look far smaller to Spark's
    estimate than they are, so they would be collected on the driver for a broadcast;
    a merge join holds neither side in memory.
    """
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in STAGING_KEY}).hint("merge")
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in STAGING_KEY])
    joined = left.join(renamed, same, how)
    if how == "full":
        joined = joined.withColumns({k: F.coalesce(k, f"_right_{k}") for k in STAGING_KEY})
    return joined.drop(*[f"_right_{k}" for k in STAGING_KEY])


def changes_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys of ``after`` that are new or whose name or value differ from
    ``before`` (NULL-safe)."""
    a = before.select(
        *STAGING_KEY,
        F.col("pays_nom").alias("_nom"),
        F.col("indicateur_nom").alias("_ind"),
        F.col("valeur").alias("old_value"),
        F.lit(True).alias("_seen"),
    )
    joined = _join_keys(after, a, "left")
    differs = (
        ~F.col("pays_nom").eqNullSafe(F.col("_nom"))
        | ~F.col("indicateur_nom").eqNullSafe(F.col("_ind"))
        | ~F.col("valeur").eqNullSafe(F.col("old_value"))
    )
    change = F.when(F.col("_seen").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return joined.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "pays_code", "annee", "indicateur_code", "change", "old_value", F.col("valeur").alias("new_value")
    )


def keyed_records(records: DataFrame) -> DataFrame:
    """Records with a valid key, under the key of the latest observations."""
    return valid_keys(records).select(
        F.col("countryiso3code").alias("pays_code"),
        F.col("date").cast("long").alias("annee"),
        F.col("indicator.id").alias("indicateur_code"),
        *RECORD_FIELDS,
    )


def missed_reverts(records: DataFrame, raw: DataFrame) -> DataFrame:
    """Fetched records that the ingest skips as known (they equal some stored
    row) although they differ from the version staging selects for their key."""
    fetched = keyed_records(records).dropDuplicates(RECORD_FIELDS)
    stored = raw.select(*RECORD_FIELDS).where(valid_key_condition())
    known = fetched.alias("f").join(stored.alias("s").hint("merge"), same_record("f", "s"), "left_semi")
    winners = valid_keys(latest_per_key(raw, RAW_KEY, ["inserted_at", "row_hash"]))
    winners = keyed_records(winners).select(*STAGING_KEY, *[F.col(f).alias(f"w_{f}") for f in RECORD_FIELDS])
    differs = reduce(
        lambda x, y: x | y,
        [~F.col(f).eqNullSafe(F.col(f"w_{f}")) for f in RECORD_FIELDS],
    )
    return (
        _join_keys(known, winners, "inner")
        .where(differs)
        .groupBy(*STAGING_KEY)
        .agg(F.max("w_value").alias("latest_value"), F.max("value").alias("fetched_value"))
    )


def load_delta(records: DataFrame, surviving_series: DataFrame, stg: DataFrame) -> DataFrame:
    """Pending fetch against the latest observations: new, changed, unchanged,
    conflicting and missing keys."""
    fetched = (
        keyed_records(records)
        .groupBy(*STAGING_KEY)
        .agg(
            F.count_distinct("value").alias("_values"),
            F.bool_or(F.col("value").isNull()).alias("_has_null"),
            F.max("value").alias("_value"),
        )
        .select(
            *STAGING_KEY,
            ((F.col("_values") > 1) | ((F.col("_values") == 1) & F.col("_has_null"))).alias("_conflict"),
            F.col("_value").alias("_fetched"),
            F.lit(True).alias("_in_fetch"),
        )
    )
    staging = stg.select(*STAGING_KEY, F.col("valeur").alias("old_value"), F.lit(True).alias("_in_stg"))
    surviving = surviving_series.select(F.col("series").alias("indicateur_code"), F.lit(True).alias("_surviving")).distinct()
    # Stored keys outside the fetched series aren't missing: they weren't asked for.
    both = (_join_keys(fetched, staging, "full").join(surviving, "indicateur_code", "left")
            .where(F.col("_in_fetch") | F.col("_surviving")))
    status = (
        F.when(F.col("_in_fetch") & F.col("_conflict"), F.lit("conflict"))
        .when(F.col("_in_fetch") & F.col("_in_stg").isNull(), F.lit("new"))
        .when(F.col("_in_fetch") & ~F.col("_fetched").eqNullSafe(F.col("old_value")), F.lit("changed"))
        .when(F.col("_in_fetch"), F.lit("unchanged"))
        .otherwise(F.lit("missing"))
    )
    new_value = F.when(F.col("_in_fetch") & ~F.col("_conflict"), F.col("_fetched"))
    return both.select(*STAGING_KEY, status.alias("status"), "old_value", new_value.alias("new_value"))
