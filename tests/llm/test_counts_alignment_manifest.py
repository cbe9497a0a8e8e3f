"""Token counts, tokenizer alignment and the Merkle manifest against plain models,
on small invented rows with NULL, empty and repeated texts and clashing columns."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm import alignment, merkle, token_counts

PIECES = [" ", "  ", "'", "s", "re", "ve", "lla", "X", "é", "漢", "1", "½", "!", "\n", "\t", ".", "\0", " ", "<|endoftext|>",
          " the", "ing", " it's", "🙂"]
SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, part long, size string, pair long"


def _random_texts(n, seed=1, extra=()):
    rng = random.Random(seed)
    return ["".join(rng.choice([*PIECES, *extra]) for _ in range(rng.randrange(1, 30))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: doc_ids out of order, few sources, one of them missing."""
    texts = _random_texts(60, extra=["▁"]) + [None, "", " ", "a ", "a  ", "word " * 4000, "b" * 20000, "same", "same"]
    order = random.Random(2).sample(range(1000), len(texts))
    return [(i, t, (None, "é", "z", "Z", "")[i % 5] if i % 7 else "z", None if i % 3 else "xx", i if i % 4 else None, 1, "x", 2)
            for i, t in zip(order, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_counts_equal_the_library():
    library = Tokenizer.from_file(token_counts.vocabulary_path())
    counter = token_counts.TokenCounter(token_counts.vocabulary_path())
    texts = _random_texts(3000) + [None, "", "a" * 5000, "x " * 3000, " " * 3000 + "y", "they'll 'sa ''s \n's 'LL"]
    want = [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]
    assert counter.count(texts).tolist() == want
    assert counter.count([]).tolist() == []


def test_counts_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    counter = token_counts.TokenCounter(token_counts.vocabulary_path())
    texts = _random_texts(150, seed=3)
    whole = counter.count(texts).tolist()
    for block in (1, 2, 7):
        monkeypatch.setattr(token_counts, "BLOCK", block)
        assert counter.count(texts).tolist() == whole


def test_counts_of_a_table(docs, rows):
    library = Tokenizer.from_file(token_counts.vocabulary_path())
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"])
             for r in token_counts.count_tokens(docs, token_counts.vocabulary_path()).collect()}
    assert found == {row[0]: (len((row[1] or "").encode()), len(library.encode(row[1] or "", add_special_tokens=False).ids))
                     for row in rows}
    assert token_counts.count_tokens(docs.limit(0), token_counts.vocabulary_path()).count() == 0


def test_merge_pieces_find_every_overlap():
    rng = np.random.default_rng(1)
    for work in (1, 3, 64):
        for size in (1, 5, 400):
            ends = [np.append(np.flatnonzero(rng.random(size) < share) + 1, size + 1) for share in (0.2, 0.6)]
            a, b, closes = alignment.overlaps(*ends, work=work)
            starts = [np.append(0, e[:-1]) for e in ends]
            want = [(i, j) for i in range(len(ends[0])) for j in range(len(ends[1]))
                    if max(starts[0][i], starts[1][j]) < min(ends[0][i], ends[1][j])]
            assert list(zip(a.tolist(), b.tolist())) == want
            assert closes.tolist() == [ends[0][i] == ends[1][j] for i, j in want]


def _groups(a, b):
    """Groups of (id, end) tokens between common ends, and the linked pairs."""
    groups, links, common = [], [], sorted({e for _, e in a} & {e for _, e in b})
    spans = [[(i, low, high) for (i, high), low in zip(side, [0] + [e for _, e in side])] for side in (a, b)]
    for low, high in zip([0] + common, common):
        inside = [[t for t in side if low <= t[1] and t[2] <= high] for side in spans]
        groups.append("|".join(",".join(str(t[0]) for t in side) for side in inside))
        links += [(x[0], y[0]) for x in inside[0] for y in inside[1] if max(x[1], y[1]) < min(x[2], y[2])]
    return groups, links


def test_alignment_matches_brute_force(docs, rows):
    a_path, b_path = alignment.tokenizer_paths()
    a_library, b_library = Tokenizer.from_file(a_path), sentencepiece.SentencePieceProcessor(model_file=b_path)
    a_library.encode_special_tokens = True
    size = lambda i: 1 if b_library.is_byte(i) else len(b_library.id_to_piece(i).replace("▁", " ").encode())
    made, holding = {}, Counter()
    for doc_id, text, *_ in rows:
        a = b = ()
        if text and "▁" not in text:
            ids = a_library.encode(" " + text, add_special_tokens=False).ids
            a = list(zip(ids, np.cumsum([len(a_library.id_to_token(i)) for i in ids]).tolist()))
            ids = b_library.encode(text)
            b = list(zip(ids, np.cumsum([size(i) for i in ids]).tolist()))
        made[doc_id] = (len(a), len(b), *_groups(a, b))
        holding.update(set(made[doc_id][3]))
    most = defaultdict(int)
    for (a, _), count in holding.items():
        most[a] = max(most[a], count)
    want = {i: (n_a, n_b, len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
                sum(holding[link] == most[link[0]] for link in links), sum(holding[link] for link in links))
            for i, (n_a, n_b, groups, links) in made.items()}
    found = {r[0]: tuple(r)[1:] for r in alignment.corpus_alignment(docs, a_path, b_path).collect()}
    assert found == want
    assert alignment.corpus_alignment(docs.limit(0), a_path, b_path).count() == 0


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_matches_one_whole_tree(docs, rows, levels):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: _hash("".join(map(field, [r[0], r[2], r[3], r[4], text])))
    sources = sorted({r[2] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[2] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: _levels([leaf(r, r[1]) for r in members[s]]) for s in sources}
    top = _levels([trees[s][-1][0] for s in sources])
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = {r["doc_id"]: r for r in merkle.tampering_report(docs, changed, levels).collect()}
    assert len(found) == len(rows)
    for number, source in enumerate(sources):
        for place, row in enumerate(members[source]):
            text = row[1].replace("\n", "") if row[1] and row[0] % 2 == 0 else row[1]
            folded, proof = leaf(row, text), ""
            for tree, at in ((trees[source], place), (top, number)):
                for nodes in tree[:-1]:
                    first = at - at % 3
                    before, after = "".join(nodes[first:at]), "".join(nodes[at + 1:first + 3])
                    proof, folded, at = proof + before + after, _hash(before + folded + after), at // 3
            assert tuple(found[row[0]]) == (row[0], leaf(row, row[1]), trees[source][-1][0], top[-1][0], _hash(proof), folded,
                                            text == row[1])


def test_manifest_of_repeated_rows_and_of_none(spark, docs):
    frame = spark.createDataFrame([(1, "a", "s", None, 1)] * 4 + [(None, None, None, None, None)] * 2,
                                  "doc_id long, text string, source string, lang string, n_chars int")
    found = merkle.manifest(frame).collect()
    assert len(found) == 6 and len({r["root"] for r in found}) == 1
    assert all(merkle.fold(r["leaf"], r["steps"]) == r["root"] == r["version_root"] for r in found)
    assert merkle.manifest(docs.limit(0)).count() == 0


def test_a_version_shares_all_nodes_but_the_changed_path():
    old = merkle.grow([str(i) for i in range(27)])
    new = merkle.version(merkle.path(old, 13), "changed")
    assert new.digest == merkle.grow(["changed" if i == 13 else str(i) for i in range(27)]).digest
    shared = lambda a, b: 1 if a is b else sum(map(shared, a.children, b.children))
    assert shared(old, new) == 6  # two beside the path on each of three levels
