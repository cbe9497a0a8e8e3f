"""How the tokens of two tokenizers lie over each other in a corpus.

Both tokenizers cut a text into byte ranges that end at rising places. Merging the
two lists of ends, A and B, tells every overlap. The merge is divided beforehand:
a binary search along each diagonal finds where a merge would stand after so many
ends, so equal pieces are merged side by side. Pieces report overlaps on their own;
groups (stretches between places where A and B tokens both end) are stitched
together over the pieces' borders.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from panelspark.llm.batches import slices
from panelspark.llm.bpe import OffsetTable
from panelspark.session import materialize

A_FILE, B_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Ends that one piece merges.
WORK = 64
#: Characters of distinct words kept with their tokens.
MOST_CHARACTERS = 10_000_000
#: A word longer than this is encoded by itself, by a library that can take it.
LONG_WORD = 10_000
#: Characters merged at once, and of the documents that look up counts together.
SLICE, PART = 1 << 20, 1 << 24
#: How A splits text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """The files of A and B in ``folder``, or else in $TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, A_FILE), os.path.join(folder, B_FILE)


def diagonal_splits(a_ends: np.ndarray, b_ends: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of A and of B lie before every ``work``-th step of the merge;
    where ends are equal, A's comes first."""
    steps = np.arange(0, len(a_ends) + len(b_ends), work)
    low, high = np.maximum(steps - len(b_ends), 0), np.minimum(steps, len(a_ends))
    while (low < high).any():
        middle = (low + high) // 2
        open_ = low < high
        taken = np.zeros(len(steps), bool)
        taken[open_] = a_ends[middle[open_]] <= b_ends[steps[open_] - middle[open_] - 1]
        low = np.where(open_ & taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    return low, steps - low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every pair of overlapping tokens in order, as places in A and in B, and
    whether both tokens end together there, which closes a group.

    The lists rise and have the same last value.
    """
    if not len(a_ends):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    a, b = diagonal_splits(a_ends, b_ends, work)
    beyond = a_ends[-1] + 1
    a_ends, b_ends = np.append(a_ends, beyond), np.append(b_ends, beyond)
    last = np.maximum(np.where(a > 0, a_ends[a - 1], 0), np.where(b > 0, b_ends[b - 1], 0))
    found = np.zeros((4, work, len(a)), np.int64)
    for step in range(work):
        a_end, b_end = a_ends[a], b_ends[b]
        end = np.minimum(a_end, b_end)
        found[:, step] = a, b, a_end == b_end, (end > last) & (end < beyond)
        of_a = a_end <= b_end
        a, b, last = np.minimum(a + of_a, len(a_ends) - 1), np.minimum(b + ~of_a, len(b_ends) - 1), end
    a, b, closes, real = found.transpose(0, 2, 1).reshape(4, -1)
    real = real.astype(bool)
    return a[real], b[real], closes[real].astype(bool)


class Rows:
    """Ids of many words, stored end to end."""

    def __init__(self):
        self.starts, self.values = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def extend(self, values: np.ndarray, ends: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
        self.values = np.concatenate([self.values, values])

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen rows joined, and the length of each."""
        lengths = self.starts[rows + 1] - self.starts[rows]
        shift = self.starts[rows] - (np.cumsum(lengths) - lengths)
        return self.values[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


class PairTokenizer:
    """Encodes texts with both tokenizers.

    Neither joins text over the border between a visible character and a space, so
    words are encoded once, many at a time, and remembered.
    """

    def __init__(self, a_path: str, b_path: str):
        with open(a_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = sorted(set(range(256)) - set(visible))
        byte = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items()}
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.a_long = Tokenizer.from_file(a_path)
        self.a_long.encode_special_tokens = True
        self.a_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_lengths[list(ranks.values())] = list(map(len, ranks))
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_path)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        self.after_blank, self.border = re.compile(r"\s "), re.compile(r"(?<=\S) ")
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.characters = 0
        self.a_rows, self.b_rows, self.exact = Rows(), Rows(), np.zeros(0, bool)

    def _learn(self, words: list[str]) -> None:
        """Encode words, each with a space before it."""
        plain = [w for w in words if w and len(w) <= LONG_WORD and "▁" not in w and not w[-1].isspace()]
        self._add(plain, self.a.encode_ordinary)
        alone = set(words) - set(plain)
        for word in alone:
            self._add([word], lambda text: self.a_long.encode(text, add_special_tokens=False).ids)

    def _add(self, words: list[str], encode_a: Callable[[str], list[int]]) -> None:
        if not words:
            return
        text = " " + " ".join(words)
        b_ids = self.b.encode(text[1:]) or [self.b.piece_to_id("▁")]  # B puts the first space itself
        exact = b"".join(map(self.b_bytes.__getitem__, b_ids)) == text.encode()
        if not exact and len(words) > 1:
            half = len(words) // 2
            self._add(words[:half], encode_a)
            self._add(words[half:], encode_a)
            return
        ends = np.cumsum([len(word.encode()) + 1 for word in words])
        for rows, lengths, ids in ((self.a_rows, self.a_lengths, encode_a(text)), (self.b_rows, self.b_lengths, b_ids)):
            ids = np.array(ids, np.int32)
            rows.extend(ids, np.searchsorted(np.cumsum(lengths[ids]), ends, "right") if exact else np.array([len(ids)]))
        self.exact = np.append(self.exact, np.full(len(words), exact))
        self.numbers.update(zip(words, range(len(self.numbers), len(self.exact))))
        self.characters += len(text)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and of B for all texts in a row, and how many each text has. A
        text that is None, empty, or not restored by its tokens has none."""
        if self.characters > MOST_CHARACTERS:
            self.forget()
        by_text = [self._words(text) if text else [] for text in texts]
        words = list(chain.from_iterable(by_text))
        self._learn([word for word in dict.fromkeys(words) if word not in self.numbers])
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(texts)), list(map(len, by_text)))
        broken = np.zeros(len(texts), bool)
        broken[owner[~self.exact[numbers]]] = True
        numbers, owner = numbers[~broken[owner]], owner[~broken[owner]]
        (a, a_sizes), (b, b_sizes) = self.a_rows.take(numbers), self.b_rows.take(numbers)
        count = lambda sizes: np.bincount(owner, sizes, len(texts)).astype(np.int64)
        return a, b, count(a_sizes), count(b_sizes)

    def _words(self, text: str) -> list[str]:
        """The words of a space and the text, without the space before each."""
        if text[0] != " " and not self.after_blank.search(text):
            return text.split(" ")
        first, *others = self.border.split(" " + text)
        return [first[1:], *others]


@lru_cache(maxsize=1)
def _tokenizers(a_path: str, b_path: str) -> tuple[PairTokenizer, OffsetTable]:
    """Both tokenizers and the decimal ids, built once per Python worker."""
    pair = PairTokenizer(a_path, b_path)
    return pair, OffsetTable([str(i) for i in range(max(len(pair.a_lengths), len(pair.b_lengths)))])


def _group_text(a, b, a_ends, b_ends, group_ends, decimals: OffsetTable) -> tuple[np.ndarray, np.ndarray]:
    """All groups as text (``a1,a2|b1;a3|b2,b3;``) and where each token's part ends."""
    a_groups, b_groups = np.searchsorted(group_ends, a_ends), np.searchsorted(group_ends, b_ends)
    a_until, b_until = np.searchsorted(a_ends, group_ends, "right"), np.searchsorted(b_ends, group_ends, "right")
    ids, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + np.append(0, b_until)[a_groups]] = a
    ids[np.arange(len(b)) + a_until[b_groups]] = b
    marks[a_until + np.append(0, b_until)[:-1] - 1] = ord("|")
    marks[a_until + b_until - 1] = ord(";")
    text = np.frombuffer(decimals.text(ids) + b" ", np.uint8).copy()
    ends = np.cumsum(decimals.starts[ids + 1] - decimals.starts[ids])
    text[ends - 1] = marks
    return text, ends


def _align(texts: list[str | None], paths: tuple[str, str]) -> dict[str, list]:
    """Columns of ALIGNED for some texts, which are merged as one."""
    pair, decimals = _tokenizers(*paths)
    a, b, n_a, n_b = pair.encode(texts)
    a_ends, b_ends = np.cumsum(pair.a_lengths[a]), np.cumsum(pair.b_lengths[b])
    at_a, at_b, closes = overlaps(a_ends, b_ends)
    owner = np.repeat(np.arange(len(texts)), n_a)[at_a]
    count = lambda owners: np.bincount(owners, minlength=len(texts))

    digests = [""] * len(texts)
    if len(a):
        text, ends = _group_text(a, b, a_ends, b_ends, a_ends[at_a[closes]], decimals)
        until = np.append(0, ends)[np.append(0, np.cumsum(n_a + n_b))]
        digests = [hashlib.sha256(text[low:high - 1]).hexdigest() if high > low else ""
                   for low, high in zip(until, until[1:])]
    # Links sorted by text, then by pair of ids.
    codes = a[at_a].astype(np.int64) * len(pair.b_lengths) + b[at_b]
    order = np.lexsort((codes, owner))
    codes, owners = codes[order], owner[order]
    first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1]))[:len(codes)])
    cuts = np.cumsum(count(owners[first]))[:-1]
    return {"n_a": n_a, "n_b": n_b, "n_groups": count(owner[closes]), "n_links": count(owner), "groups_sha256": digests,
            "pairs": np.split(codes[first], cuts), "times": np.split(np.diff(np.append(first, len(codes))), cuts)}


COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_documents(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Every document's alignment: tokens of A and B, groups, overlapping pairs of
    tokens (links), a digest of the groups, the distinct linked pairs of ids
    (``pairs``: A's id times the size of B's vocabulary, plus B's id) and the links
    of each (``times``). ``part`` numbers runs of documents that one task read.

    One row per input row. Texts that are NULL, empty or not restored by their
    tokens have no tokens; special tokens' strings are plain text.
    """
    struct = T.StructType.fromDDL(f"doc_id long, part long, {COUNTS}, pairs array<long>, times array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(struct)
        part, size = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1).to_pylist(), SLICE):
                columns = {"doc_id": batch.column(0).slice(at, len(texts)), "part": [part] * len(texts)}
                columns |= _align(texts, (a_path, b_path))
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)
                at, size = at + len(texts), size + sum(len(text or "") for text in texts)
                if size > PART:
                    part, size = part + 1, 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, struct)


def _look_up(docs: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Sums over the links of one part's documents."""
    known = known.sort_values("pair")
    ends = np.cumsum(docs["pairs"].map(len))
    pairs, times = (np.concatenate([*docs[name], np.zeros(0, np.int64)]).astype(np.int64) for name in ("pairs", "times"))
    at = np.searchsorted(known["pair"], pairs)
    for name, value in (("n_best", known["best"]), ("count_sum", known["documents"])):
        total = np.append(0, np.cumsum(value.to_numpy(np.int64)[at] * times))
        docs[name] = total[ends] - total[np.append(0, ends[:-1])]
    return docs.drop(columns=["part", "pairs", "times"])


def corpus_alignment(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Alignment of every document, judged by the whole corpus.

    A pair of ids counts in how many documents it is linked. Beside the columns of
    :func:`align_documents` up to the digest, each row has ``n_best`` (links whose
    pair counts as much as any pair of its A id) and ``count_sum`` (the counts of
    all its links). Repeated rows count as documents of their own. Counts reach the
    documents by parts of many documents, each pair once, so no link is shuffled.
    An empty table gives no rows; other columns are ignored.
    """
    aligned = materialize(align_documents(docs, a_path, b_path))
    in_parts = materialize(aligned.select("part", F.explode("pairs").alias("pair"))
                           .groupBy("part", "pair").agg(F.count("*").alias("documents")))
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=b_path).get_piece_size()
    counts = materialize(in_parts.groupBy("pair").agg(F.sum("documents").alias("documents"))
                         .withColumn("a", F.floor(F.col("pair") / vocabulary)))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    judged = counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    known = in_parts.select("part", "pair").join(judged, "pair")
    return aligned.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(
        _look_up, f"doc_id long, {COUNTS}, n_best long, count_sum long")
