"""Declarative data-quality checks.

Each ``find_*`` function returns the violating rows (no rows means a pass);
each ``count_*`` function returns one aggregate Column or a small frame, so a
report over many checks reads every table once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """Raised when a run must stop because a data test failed."""


def find_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is NULL (empty strings are not NULL)."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    return df.where(cond)


def find_repeated(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Non-NULL values occurring in two or more rows, with their row count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def find_not_accepted(df: DataFrame, column: str, accepted: Sequence[str],
                      count_name: str = "row_count") -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` (exact comparison)."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def find_repeated_combination(df: DataFrame, columns: Sequence[str],
                              count_name: str = "row_count") -> DataFrame:
    """Column tuples occurring more than once; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def find_orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row.

    The NULL filter comes first: an anti-join alone would keep NULL keys.
    The parent side is reduced to its distinct keys before the join.
    """
    keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_pk"), "left_anti"
    )


def require_passed(report: DataFrame, note: str = "") -> None:
    """Fail when a row of a check report (see :func:`evaluate`) didn't pass."""
    failed = [f"{r.table_name}.{r.column_names} {r.check_name} ({r.failures})" for r in report.where("NOT passed").collect()]
    if failed:
        raise CheckFailed(note + "failed: " + ", ".join(failed))


@dataclass(frozen=True)
class Check:
    """One declared test: kind is not_null, unique, accepted_values,
    unique_combination or relationships."""

    table: str
    kind: str
    columns: tuple[str, ...]
    accepted: tuple[str, ...] = ()
    parent: str | None = None
    parent_column: str | None = None

    @property
    def column_names(self) -> str:
        return ",".join(self.columns)


def evaluate(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Evaluate checks and return ``(table_name, check_name, column_names,
    failures, passed)``, one row per check.

    All not_null checks of a table share one aggregation pass; each other
    check is one small grouped aggregate. The result is a union of tiny frames.
    """
    spark = next(iter(tables.values())).sparkSession
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_table.setdefault(c.table, []).append(c)
    for table, cs in by_table.items():
        cols = [c.columns[0] for c in cs]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"),
                                F.lit("not_null").alias("check_name"),
                                F.lit(c).alias("column_names"),
                                F.col(f"n{i}").cast("long").alias("failures"),
                            )
                            for i, c in enumerate(cols)
                        ]
                    )
                ).alias("r")
            ).select("r.*")
        )
    for c in checks:
        if c.kind == "not_null":
            continue
        df = tables[c.table]
        if c.kind == "unique":
            bad = find_repeated(df, c.columns[0])
        elif c.kind == "accepted_values":
            bad = find_not_accepted(df, c.columns[0], c.accepted)
        elif c.kind == "unique_combination":
            bad = find_repeated_combination(df, c.columns)
        elif c.kind == "relationships":
            bad = find_orphans(df, c.columns[0], tables[c.parent], c.parent_column)
        else:
            raise ValueError(f"unknown check kind {c.kind}")
        parts.append(
            bad.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
                F.lit(c.table).alias("table_name"),
                F.lit(c.kind).alias("check_name"),
                F.lit(c.column_names).alias("column_names"),
                "failures",
            )
        )
    report = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame(
        [], "table_name string, check_name string, column_names string, failures bigint"
    )
    return report.withColumn("passed", F.col("failures") == 0)
