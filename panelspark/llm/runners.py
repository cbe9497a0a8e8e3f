"""One ``(spark, data_dir)`` function per published query over the tables
``documents``, ``labels`` and ``embeddings``, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import alignment, bpe, exact_copies, language, licences, merkle, packing, quality, repeated_windows
from panelspark.llm import shingle_join, token_counts, toxicity, vectors
from panelspark.llm.folds import in_fold
from panelspark.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out of training."""
    docs, held_out = _read(spark, data_dir, "documents"), in_fold(5, 0)
    labels = _read(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("class"))
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of training."""
    docs, held_out = _read(spark, data_dir, "documents"), in_fold(3, 1)
    model = language.learn_languages(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("class")))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return shingle_join.join_similar(_read(spark, data_dir, "documents"), percent=85, size=4)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return bpe.token_digests(_read(spark, data_dir, "documents"), bpe.vocabulary_path())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages seen earlier."""
    return repeated_windows.remove_repeats(_read(spark, data_dir, "documents"), window=20).drop("kept_text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts, and the one that stays."""
    return exact_copies.find_copies(_read(spark, data_dir, "documents"))


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and copied licence text in every document."""
    return licences.scan_licences(_read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    packed = packing.pack(_read(spark, data_dir, "documents"), bpe.vocabulary_path(), capacity=4096, end_id=1)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out of training."""
    docs, held_out = _read(spark, data_dir, "documents"), in_fold(3, 1)
    labels = _read(spark, data_dir, "labels").select("doc_id", "toxic")
    classes = (docs.select("doc_id").where(~held_out).join(labels, "doc_id", "left")
               .select("doc_id", F.coalesce("toxic", F.lit(toxicity.UNLABELLED)).alias("class")))
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, classes))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label."""
    return vectors.near_duplicates(_read(spark, data_dir, "embeddings"), threshold=0.93)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counts = token_counts.count_tokens(_read(spark, data_dir, "documents"), token_counts.vocabulary_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return alignment.corpus_alignment(_read(spark, data_dir, "documents"), *alignment.tokenizer_paths())


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest's proof of every document, tried on documents of which about half
    lost their line breaks."""
    half = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    changed = F.when(half, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return merkle.tampering_report(_read(spark, data_dir, "documents"), changed)
