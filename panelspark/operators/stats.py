"""Cross-sectional statistics over the latest observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import growth_pct
from panelspark.functions.scalars import finite_or_null


def has_number(col: str) -> Column:
    """Neither NULL nor NaN."""
    return F.col(col).isNotNull() & ~F.isnan(col)


def coverage(stg: DataFrame, group: Sequence[str], entity: str, value: str) -> DataFrame:
    """Rows, entities reporting a non-NULL value, and NULL values per group."""
    return stg.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(F.col(value).isNotNull(), F.col(entity))).alias("countries"),
        F.count_if(F.col(value).isNull()).cast("long").alias("null_values"),
    )


def summary_stats(stg: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of numeric values."""
    v = F.col(value)
    return stg.where(has_number(value)).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
        F.stddev_samp(v).alias("stddev_value"),
    )


def approx_quantiles(stg: DataFrame, group: Sequence[str], value: str,
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median and 90th percentile per group.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches after the shuffle; with the default accuracy the rank error is
    at most 1/10,000 of the group size.
    """
    v = F.col(value)
    return stg.where(has_number(value)).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(v, 0.5, accuracy).alias("p50"),
        F.percentile_approx(v, 0.9, accuracy).alias("p90"),
    )


def approx_distinct(stg: DataFrame, group: Sequence[str], entity: str, value: str) -> DataFrame:
    """Exact rows and an estimated number of distinct entities per group.

    Theta sketches merge map-side, so the count costs one small shuffle. They
    hold up to 16,384 entities exactly and are within about 1% beyond that.
    """
    return stg.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.expr(f"CAST(theta_sketch_estimate(theta_sketch_agg(`{entity}`, 14)) AS BIGINT)").alias("countries"),
    )


def top_k(stg: DataFrame, group: Sequence[str], value: str, tie: str, k: int,
          rank_name: str = "place") -> DataFrame:
    """The k rows with the greatest value per group (ties by ``tie`` ascending).

    ``row_number() <= k`` lets Spark keep only k rows per group in each map
    task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(tie).asc())
    return stg.where(has_number(value)).withColumn(rank_name, F.row_number().over(w)).where(
        F.col(rank_name) <= k
    )


def most_recent(stg: DataFrame, entity: Sequence[str], period: str, value: str) -> DataFrame:
    """Per entity: the greatest period with a non-NULL value, and that value."""
    return stg.where(F.col(value).isNotNull()).groupBy(*entity).agg(
        F.max(period).alias(period),
        F.max_by(value, period).alias(value),
    )


def series_growth(stg: DataFrame, series: Sequence[str], period: str, value: str) -> DataFrame:
    """Previous-row value and percent growth along every series."""
    w = Window.partitionBy(*series).orderBy(period)
    prev = F.lag(value).over(w)
    return stg.select(*series, period, value, prev.alias("prev_value")).withColumn(
        "growth_pct", growth_pct(value, "prev_value")
    )


def gaps(stg: DataFrame, series: Sequence[str], period: str) -> DataFrame:
    """Runs of missing periods between consecutive present periods of a series."""
    present = stg.select(*series, period).where(F.col(period).isNotNull()).distinct()
    w = Window.partitionBy(*series).orderBy(period)
    nxt = F.lead(period).over(w)
    stepped = present.withColumn("_next", nxt).where(F.col("_next") - F.col(period) > 1)
    return stepped.select(
        *series,
        (F.col(period) + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col(period) - 1).alias("missing"),
    )


def filled_share(wide: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Number and share of non-NULL measure columns per row."""
    filled = sum((F.col(m).isNotNull().cast("long") for m in measures), F.lit(0).cast("long"))
    return wide.select(*keys, filled.alias("filled")).withColumn(
        "share", F.col("filled") / F.lit(float(len(measures)))
    )


def interpolate(stg: DataFrame, series: Sequence[str], period: str, value: str) -> DataFrame:
    """One row per period from the first to the last known one of each series;
    periods without a finite value lie on the line between their neighbours."""
    known = stg.where(has_number(value) & (F.abs(value) != F.lit(float("inf"))))
    w = Window.partitionBy(*series).orderBy(period)
    spans = known.select(*series, F.col(period).alias("_from"), F.col(value).alias("_start"),
                         F.lead(period).over(w).alias("_to"), F.lead(value).over(w).alias("_end"))
    last = F.coalesce(F.col("_to") - 1, F.col("_from"))
    years = spans.select("*", F.explode(F.sequence("_from", last)).alias(period))
    filled = F.col(period) > F.col("_from")
    on_line = F.col("_start") + (F.col("_end") - F.col("_start")) * (F.col(period) - F.col("_from")) / (
        F.col("_to") - F.col("_from"))
    return years.select(*series, period, F.when(filled, on_line).otherwise(F.col("_start")).alias(value),
                        filled.alias("filled"))


def correlations(stg: DataFrame, code: str, point: Sequence[str], value: str) -> DataFrame:
    """Pearson correlation of each pair of codes over the points they share, NULL
    where one of them is constant there. A point has one row per code, so the pairs
    grow with the number of codes, not with the data."""
    known = stg.where(F.col(code).isNotNull() & has_number(value) & (F.abs(value) != F.lit(float("inf"))))
    a = known.select(*point, F.col(code).alias("code_a"), F.col(value).alias("_a"))
    b = known.select(*point, F.col(code).alias("code_b"), F.col(value).alias("_b"))
    varies = (F.min("_a") < F.max("_a")) & (F.min("_b") < F.max("_b"))
    # corr() fails on a constant column; dividing by one deviation at a time doesn't underflow.
    scaled = F.try_divide(F.try_divide(F.covar_pop("_a", "_b"), F.stddev_pop("_a")), F.stddev_pop("_b"))
    return a.join(b, list(point)).where("code_a < code_b").groupBy("code_a", "code_b").agg(
        F.count(F.lit(1)).alias("n"), F.when(varies, scaled).alias("correlation"))


def suspects(df: DataFrame, series: list[str], period: str, value: str, times: float = 10.0) -> DataFrame:
    """Values that break out of their own series: farther outside the range of their
    two neighbours than ``times`` the series' median step.

    Neighbours are the rows before and after, across missing periods; values that are
    NULL or not finite are left out first. A steady trend has no suspects, and the
    unit of measurement doesn't matter.
    """
    whole = Window.partitionBy(*series)
    ordered, v = whole.orderBy(period), F.col(value)
    near = (df.where(finite_or_null(v).isNotNull())
            .withColumn("previous_value", F.lag(value).over(ordered)).withColumn("next_value", F.lead(value).over(ordered))
            .withColumn("typical_step", F.median(F.abs(v - F.col("previous_value"))).over(whole)))
    above, below = v - F.greatest("previous_value", "next_value"), F.least("previous_value", "next_value") - v
    return (near.where("previous_value IS NOT NULL AND next_value IS NOT NULL")
            .withColumn("distance", F.greatest(F.lit(0.0), above, below))
            .where(F.col("distance") > times * F.col("typical_step"))
            .select(*series[:1], period, *series[1:], value, "previous_value", "next_value", "typical_step", "distance"))
