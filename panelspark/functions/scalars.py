"""Scalar column expressions.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.schema import RECORD_FIELDS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of the value's text; NULL stays NULL.

    Integers are cast to their decimal text first, so a year key does not
    depend on how the year column is typed.
    """
    return F.md5(_col(c).cast("string"))


def _sorted_struct(c: Column, dtype: T.DataType) -> Column:
    """Rebuild a struct with its fields in name order, recursively. A negative
    zero becomes zero, as the two are equal."""
    if isinstance(dtype, T.DoubleType):
        return F.when(c == 0, F.lit(0.0)).otherwise(c)
    if not isinstance(dtype, T.StructType):
        return c
    fields = sorted(dtype.fields, key=lambda f: f.name)
    inner = F.struct(*[_sorted_struct(c.getField(f.name), f.dataType).alias(f.name) for f in fields])
    return F.when(c.isNull(), F.lit(None)).otherwise(inner)


def record_struct(schema: T.StructType, fields: list[str] = RECORD_FIELDS) -> Column:
    """The record fields as one struct, keys sorted at every depth."""
    types = {f.name: f.dataType for f in schema.fields}
    return F.struct(*[_sorted_struct(F.col(n), types[n]).alias(n) for n in sorted(fields)])


def row_fingerprint(schema: T.StructType, fields: list[str] = RECORD_FIELDS) -> Column:
    """SHA-256 hex of the record's canonical JSON text.

    Canonical means: keys sorted at every depth, no white space, NULL fields
    written as ``null`` and non-ASCII characters left unescaped. Records equal
    on every field get equal digests; the audit columns take no part.
    """
    text = F.to_json(record_struct(schema, fields), {"ignoreNullFields": "false"})
    return F.sha2(text, 256)


def finite_or_null(c: Column) -> Column:
    """NULL for NaN and the infinities, the value otherwise."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator, NULL on a NULL or zero divisor or a non-finite result."""
    return finite_or_null(F.try_divide(_col(numerator), _col(denominator)))


def growth_pct(current: str | Column, previous: str | Column) -> Column:
    """Percent change from previous to current; NULL if either is NULL,
    the previous value is zero, or the result is not finite."""
    cur, prev = _col(current), _col(previous)
    return finite_or_null(F.try_divide(cur - prev, prev) * F.lit(100))


def default_category(c: str | Column, default: str) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def year_as_long(c: str | Column) -> Column:
    """Year text to a long; under ANSI mode a non-integer text fails the job."""
    return _col(c).cast("long")
