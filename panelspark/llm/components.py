"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.session import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    # Halved hashes, so that the sum of many doesn't overflow a decimal.
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    return tuple(row)


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Beside each edge, the smallest of ``a`` and everything that ``a`` is linked to."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every linked id.

    ``links`` has the columns ``a`` and ``b`` (long). Rounds of large-star and
    small-star steps turn each component into a star around its smallest id;
    each round moves only the link table, and a large component needs few more
    rounds than a small one. Ids without links aren't returned.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _fingerprint(edges)
    while before[0]:
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("edge")).select("edge.*")
        large = (_to_smallest(both).where("b > a AND b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .distinct())
        edges = materialize(
            _to_smallest(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select("b", "b").distinct())
