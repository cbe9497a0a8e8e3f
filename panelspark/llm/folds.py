"""Which rows a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_fold(parts: int, fold: int) -> Column:
    """True for rows whose CRC-32 of the doc_id, written as text, leaves ``fold``
    when divided by ``parts``; false where doc_id is NULL."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == fold, F.lit(False))


def sample_per_class(docs: DataFrame, classes: DataFrame, per_class: int) -> DataFrame:
    """``text``, ``n_chars`` and ``class`` of at most ``per_class`` documents of
    each class, drawn by hash.

    ``classes`` has ``doc_id`` and ``class``; rows where either is NULL are left
    out. The draw itself moves only ids, and its bounded result is what the
    texts are looked up with. Ids whose hash lies far above the place where the
    draw ends are left out before ranking, so however large a class is, about
    twice ``per_class`` ids of it are ranked.
    """
    known = classes.where("doc_id IS NOT NULL AND class IS NOT NULL").select(
        "doc_id", "class", F.xxhash64("doc_id").alias("hash"))
    share = known.groupBy("class").agg((F.lit(2.0 * per_class + 100) / F.count("*")).alias("share"))
    low = F.col("hash") / F.lit(2.0 ** 64) + 0.5 < F.col("share")
    order = Window.partitionBy("class").orderBy("hash", "doc_id")
    drawn = (known.join(F.broadcast(share), "class").where(low).withColumn("nth", F.row_number().over(order))
             .where(F.col("nth") <= per_class).select("doc_id", "class"))
    sizes = docs["n_chars"] if "n_chars" in docs.columns else F.lit(None)
    return (docs.where("text IS NOT NULL").select("doc_id", "text", sizes.cast("long").alias("n_chars"))
            .join(F.broadcast(drawn), "doc_id").select("text", "n_chars", "class"))
