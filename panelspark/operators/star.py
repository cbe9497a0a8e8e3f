"""Star-schema building blocks: dimensions, lookup enrichment and facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions import default_category, surrogate_key


def dimension(
    df: DataFrame,
    key: str,
    key_id: str,
    key_out: str | None = None,
    labels: Sequence[tuple[str, str]] = (),
    placeholders: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """One row per distinct non-NULL ``key``, with its hash id, the greatest
    non-NULL value of each label column, and typed NULL placeholder columns.

    Members whose other values are all NULL are kept.
    """
    members = df.where(F.col(key).isNotNull())
    if labels:
        base = members.groupBy(key).agg(*[F.max(src).alias(out) for src, out in labels])
    else:
        base = members.select(key).distinct()
    return base.select(
        surrogate_key(key).alias(key_id),
        F.col(key).alias(key_out or key),
        *[F.col(out) for _, out in labels],
        *[F.lit(None).cast(t).alias(n) for n, t in placeholders],
    )


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    left_on: str,
    right_on: str,
    value: str,
    default: str,
) -> DataFrame:
    """Left join to a lookup on exact equality; every matching lookup row
    yields a row, a missing or NULL value takes ``default``.

    The lookup is a hand-edited table of a few rows; Spark broadcasts it on
    its measured size, and falls back to a shuffle join if it ever grows.
    """
    right = lookup.select(F.col(right_on).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(right, F.col(left_on) == F.col("_lk"), "left")
    return joined.withColumn(value, default_category("_lv", default)).drop("_lk", "_lv")


def fact(df: DataFrame, keys: Sequence[tuple[str, str]], measure: str) -> DataFrame:
    """Rows with a non-NULL measure under hash keys of their natural keys,
    recomputed rather than looked up, so no join with the dimensions."""
    return df.where(F.col(measure).isNotNull()).select(
        *[surrogate_key(src).alias(out) for src, out in keys], F.col(measure)
    )
