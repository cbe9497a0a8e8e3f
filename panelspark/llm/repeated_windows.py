"""Removal of passages that stand earlier in the corpus.

A window is a fixed number of consecutive words. Consecutive windows that share
their minimiser (the smallest hash of a short run of words inside them) travel
together, as one packed string, to the bucket of that minimiser. Equal windows
have equal minimisers, so they meet there; in order of document and place, the
first one stays and later ones mark their words for removal.

Most minimisers occur once in the corpus. They are counted first, and only
strings whose minimiser occurs again are packed and sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.batches import flat_map
from panelspark.llm.shingles import ngram_hashes
from panelspark.session import materialize


def super_runs(words: list[bytes], window: int,
               seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first window and number of windows of each run of windows that
    share their minimiser, and whether the minimiser stands in the text again.
    ``seed`` is the number of words hashed together."""
    least = ngram_hashes(words, seed).view(np.int64)
    ordered = np.sort(least)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    reach, span = 1, window - seed + 1
    while reach < span and len(least):
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    if not len(least):
        return least, np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, bool)
    starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    minimisers, sizes = least[starts], np.diff(np.append(starts, len(least)))
    return minimisers, starts.astype(np.int32), sizes.astype(np.int32), np.isin(minimisers, repeated)


def _repeats(window: int):
    """Read packed strings in order of minimiser, document and place; yield the
    windows that were seen before, as runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, set()
        for batch in batches:
            found = []
            for minimiser, doc_id, start, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if minimiser != current:
                    current, seen = minimiser, set()
                gaps = [-1, *np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist(), len(packed)]
                first = None
                for i in range(len(gaps) - window):
                    text = packed[gaps[i] + 1:gaps[i + window]]
                    if text in seen:
                        first = i if first is None else first
                    else:
                        seen.add(text)
                        if first is not None:
                            found.append((doc_id, start + first, i - first))
                            first = None
                if first is not None:
                    found.append((doc_id, start + first, len(gaps) - window - first))
            ids, starts, sizes = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(sizes, pa.int32())],
                names=["doc_id", "start", "windows"])
    return run


def remove_repeats(docs: DataFrame, window: int = 20, seed: int = 5) -> DataFrame:
    """Remove each word covered by a window that also starts earlier: in a
    document with a smaller doc_id, or before in the same one. Windows are judged
    on the input, not on what is left.

    Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by
    one space) and kept_text, which is NULL where nothing was removed. One row
    per document; NULL and empty texts have no words. doc_id must be unique and
    not NULL to be compared: rows with a NULL doc_id lose nothing. Other columns
    are ignored.
    """
    def survey(doc_id, text):
        words = (text or "").encode().split()
        yield doc_id, len(words), hashlib.sha256(b" ".join(words)).hexdigest(), *super_runs(words, window, seed)

    surveyed = materialize(flat_map(
        docs, ["doc_id", "text"], "doc_id long, n_words long, sha256 string, minimisers array<long>, "
        "starts array<int>, windows array<int>, again array<boolean>", survey))
    runs = (surveyed.where("doc_id IS NOT NULL")
            .select("doc_id", F.explode(F.arrays_zip("minimisers", "starts", "windows", "again")).alias("run"))
            .select(F.col("run.minimisers").alias("minimiser"), "doc_id", F.col("run.starts").alias("start"),
                    F.col("run.windows").alias("windows"), F.col("run.again").alias("again")))
    shared = (runs.withColumn("times", F.count("*").over(Window.partitionBy("minimiser")))
              .where("times > 1 OR again")
              .groupBy("doc_id").agg(F.collect_list(F.struct("minimiser", "start", "windows")).alias("runs")))

    def pack(doc_id, text):
        yield doc_id, zstandard.compress(b" ".join((text or "").encode().split()), 3)

    packed_texts = flat_map(docs, ["doc_id", "text"], "doc_id long, packed binary", pack)
    sharing = materialize(packed_texts.join(shared, "doc_id"))

    def strings(doc_id, packed, found):
        words = zstandard.decompress(packed).split(b" ")
        for run in found:
            yield (run["minimiser"], doc_id, run["start"],
                   b" ".join(words[run["start"]:run["start"] + run["windows"] + window - 1]))

    sent = flat_map(sharing, ["doc_id", "packed", "runs"],
                    "minimiser long, doc_id long, start int, packed binary", strings)
    repeats = (sent.repartition("minimiser").sortWithinPartitions("minimiser", "doc_id", "start")
               .mapInArrow(_repeats(window), "doc_id long, start int, windows int")
               .groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats")))

    def cut(doc_id, packed, found):
        words = zstandard.decompress(packed).split(b" ")
        keep = np.ones(len(words), bool)
        for run in found:
            keep[run["start"]:run["start"] + run["windows"] + window - 1] = False
        text = b" ".join(word for word, stays in zip(words, keep.tolist()) if stays)
        yield doc_id, int((~keep).sum()), hashlib.sha256(text).hexdigest(), text.decode()

    cuts = flat_map(sharing.select("doc_id", "packed").join(repeats, "doc_id"), ["doc_id", "packed", "repeats"],
                    "doc_id long, n_removed long, cut_sha256 string, kept_text string", cut)
    return surveyed.select("doc_id", "n_words", "sha256").join(cuts, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"), "kept_text")
