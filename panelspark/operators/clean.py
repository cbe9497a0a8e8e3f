"""Version resolution, key validation and flattening of the raw log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the newest row of each key: the greatest ``order_by`` tuple wins.

    NULL key values form their own group. ``row_number() = 1`` lets Spark run
    a per-partition top-1 before the shuffle, so a key with millions of
    versions sends one row per map task, not all of them; filters on key
    columns placed after this operator are pushed below it to the scan.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*[c.desc_nulls_last() for c in _cols(order_by)])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def valid_key_condition(code: str = "countryiso3code", date: str = "date") -> Column:
    """Country code neither NULL nor empty, year not NULL; no trimming."""
    c, d = F.col(code), F.col(date)
    return c.isNotNull() & (c != F.lit("")) & d.isNotNull()


def valid_keys(df: DataFrame, code: str = "countryiso3code", date: str = "date") -> DataFrame:
    return df.where(valid_key_condition(code, date))


def invalid_key_reason(code: str = "countryiso3code", date: str = "date") -> Column:
    """Why a row fails the key filter: the first of null_code, empty_code and
    null_date that applies; NULL for a valid row."""
    c, d = F.col(code), F.col(date)
    return (
        F.when(c.isNull(), F.lit("null_code"))
        .when(c == F.lit(""), F.lit("empty_code"))
        .when(d.isNull(), F.lit("null_date"))
    )


def quarantine(df: DataFrame, code: str = "countryiso3code", date: str = "date") -> DataFrame:
    """Rows the key filter would drop, unchanged, with the reason."""
    reason = invalid_key_reason(code, date)
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())


def flatten(df: DataFrame, mapping: Sequence[tuple[str, str | Column, str | None]]) -> DataFrame:
    """Select (output name, source column or field path, optional cast type)."""
    out = []
    for name, source, dtype in mapping:
        c = F.col(source) if isinstance(source, str) else source
        out.append((c.cast(dtype) if dtype else c).alias(name))
    return df.select(*out)
