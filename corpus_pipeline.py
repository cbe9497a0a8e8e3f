"""Prepare a corpus for training: language, copies, near-copies, repeated
passages, packing.

Every stage takes ``(spark, docs, data_dir)`` and returns a frame that is stored
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``. As its result is stored by then, a stage's intermediate
files are removed when the next stage begins. Rows reach Python in small batches, so
what runs Python is stored inside its stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import bpe, exact_copies, language, packing, repeated_windows, shingle_join
from panelspark.llm.batches import small_batches
from panelspark.session import materialize, recorded_folders, remove_folders
from panelspark.sources.tables import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_finished: list[str] = []


def _stage(function: Stage) -> Stage:
    """Remove the files of the stage before, note those of this one, and keep
    batches for Python small."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        _finished[:] = remove_folders(spark, _finished, docs)
        with recorded_folders() as made, small_batches(spark):
            result = function(spark, docs, data_dir)
        _finished.extend(made)
        return result
    return run_stage


@_stage
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told. The languages are learned
    from the documents that name theirs; if none does, all documents stay."""
    model = language.learn_languages(docs, docs.select("doc_id", F.col("lang").alias("class")))
    if not model.dictionaries:
        return docs
    rejected = materialize(language.identify(docs, model).where("rejected").select("doc_id"))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


@_stage
def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with identical texts, keep the one with the largest doc_id."""
    return exact_copies.drop_copies(docs)


@_stage
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest doc_id of each group of near-duplicates: five-word
    shingles, similarity 0.8 or more."""
    similar = shingle_join.join_similar(docs, percent=80, size=5).where("doc_id <> component_id").select("doc_id")
    return docs.join(similar, "doc_id", "left_anti").select(docs.columns)


@_stage
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; drop documents of which
    nothing is left. Untouched documents keep their exact text."""
    cut = materialize(repeated_windows.remove_repeats(docs).where("kept_text IS NOT NULL")
                      .select("doc_id", "kept_text"))
    stored, found = docs.alias("stored"), cut.alias("cut")
    own, new = {name: F.col(f"stored.`{name}`") for name in docs.columns}, F.col("cut.kept_text")
    changed = own | {"text": F.coalesce(new, own["text"])}
    if "n_chars" in own:
        changed["n_chars"] = F.when(new.isNull(), own["n_chars"]).otherwise(
            F.length(new)).cast(docs.schema["n_chars"].dataType)
    return (stored.join(found, own["doc_id"] == F.col("cut.doc_id"), "left").where(new.isNull() | (new != ""))
            .select(*[column.alias(name) for name, column in changed.items()]))


@_stage
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of what is left into training sequences."""
    return packing.pack(docs, bpe.vocabulary_path())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("near-duplicates", keep_one_of_similar),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    _finished[:] = remove_folders(spark, _finished, docs)
    return docs
