"""Column-level functions: fingerprints, surrogate keys and safe arithmetic."""

from panelspark.functions.scalars import (
    default_category,
    finite_or_null,
    growth_pct,
    record_struct,
    row_fingerprint,
    safe_ratio,
    surrogate_key,
    year_as_long,
)

__all__ = [
    "default_category",
    "finite_or_null",
    "growth_pct",
    "record_struct",
    "row_fingerprint",
    "safe_ratio",
    "surrogate_key",
    "year_as_long",
]
