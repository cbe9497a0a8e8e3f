"""Text quality by a factorisation machine.

A document is a sparse vector of hashed words, structure statistics and its
recorded length. Each feature has a weight and a short factor vector; the
products of factor vectors weigh every pair of features. The sum over all pairs
needs one pass, since it is half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from panelspark.llm.batches import flat_map
from panelspark.llm.folds import sample_per_class

BUCKETS = 1 << 14
FACTORS = 6
LETTERS, CAPITALS = re.compile(r"[^\W\d_]"), re.compile(r"[A-ZÀ-ÖØ-Þ]")
#: Structure statistics and metadata, in the order in which they follow the buckets.
STATISTICS = ("length", "words", "letters", "capitals", "spaces", "lines", "word length", "distinct words",
              "most frequent word", "words ending in a letter", "distinct lines", "recorded length", "constant")


def features(text: str | None, n_chars: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values. Each distinct word counts equally, and all
    words together have length one, so long texts aren't louder than short ones."""
    text = text or ""
    words = Counter(text.split())
    total, size = sum(words.values()), max(1, len(text))
    lines = text.split("\n")
    letters = len(LETTERS.findall(text))
    statistics = (
        math.log1p(len(text)) / 10, math.log1p(total) / 10, letters / size,
        len(CAPITALS.findall(text)) / max(1, letters), text.count(" ") / size, len(lines) / max(1, total),
        min(2.0, letters / max(1, total) / 10), len(words) / max(1, total),
        max(words.values(), default=0) / max(1, total),
        sum(n for word, n in words.items() if word[-1].isalpha()) / max(1, total),
        len(set(lines)) / len(lines), math.log1p(max(0, n_chars or 0)) / 10, 1.0)
    hashed = np.fromiter((crc32(word.encode()) % BUCKETS for word in words), np.int64, len(words))
    ids = np.concatenate([hashed, BUCKETS + np.arange(len(STATISTICS))])
    return ids, np.concatenate([np.full(len(words), 1 / math.sqrt(max(1, len(words)))), statistics])


class FactorisationMachine:
    def __init__(self, seed: int = 7):
        size = BUCKETS + len(STATISTICS)
        self.weights = np.zeros(size)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS))

    def _sum(self, ids: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        scaled = self.factors[ids] * values[:, None]
        total = scaled.sum(0)
        return self.weights[ids] @ values + 0.5 * (total @ total - (scaled * scaled).sum()), total, scaled

    def score(self, ids: np.ndarray, values: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self._sum(ids, values)[0]))))

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 15, rate: float = 0.1,
            decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
        """Logistic loss by AdaGrad, one example at a time; both classes weigh the same."""
        positives = sum(label for *_, label in examples)
        share = {1: len(examples) / max(1, 2 * positives), 0: len(examples) / max(1, 2 * (len(examples) - positives))}
        seen_w, seen_f = np.full_like(self.weights, 1e-3), np.full_like(self.factors, 1e-3)
        order = np.random.default_rng(seed)
        for _ in range(epochs):
            for at in order.permutation(len(examples)):
                ids, values, label = examples[at]
                _, total, scaled = self._sum(ids, values)
                slope = (self.score(ids, values) - label) * share[label]
                step_w = slope * values + decay * self.weights[ids]
                step_f = slope * values[:, None] * (total - scaled) + decay * self.factors[ids]
                seen_w[ids] += step_w ** 2
                seen_f[ids] += step_f ** 2
                self.weights[ids] -= rate * step_w / np.sqrt(seen_w[ids])
                self.factors[ids] -= rate * step_f / np.sqrt(seen_f[ids])
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> FactorisationMachine:
    """Train on at most ``per_class`` documents of each class. ``labels`` has
    ``doc_id`` and ``class`` (1: good, 0: poor)."""
    rows = sample_per_class(docs, labels, per_class).collect()
    rows.sort(key=lambda row: (row["text"], row["class"]))
    return FactorisationMachine().fit([(*features(row["text"], row["n_chars"]), row["class"]) for row in rows])


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text.

    One row per input row. NULL counts as empty text, a missing or NULL n_chars
    as 0, and other columns are ignored.
    """
    def run(doc_id, text, n_chars):
        yield doc_id, model.score(*features(text, n_chars))

    if "n_chars" not in docs.columns:
        docs = docs.selectExpr("doc_id", "text", "CAST(NULL AS BIGINT) AS n_chars")
    return flat_map(docs, ["doc_id", "text", "n_chars"], "doc_id long, score double", run)
