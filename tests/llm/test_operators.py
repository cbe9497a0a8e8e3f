"""Each operator against a plain model of its result, on small invented rows
that include NULL, empty and repeated texts and columns with clashing names."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from panelspark.llm import bpe, exact_copies, language, licences, packing, quality, repeated_windows, shingle_join
from panelspark.llm import toxicity, vectors
from panelspark.llm.batches import BATCH_BYTES, flat_map
from panelspark.session import materialize

SCHEMA = "doc_id long, text string, n_chars long, score string, part string, component_id string, kept_text string"
WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("ban", "dor", "fel", "gim", "sut", "")]


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", "x", "x", "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: random words, exact and near copies, a shared passage,
    one repeated word, and odd ones."""
    rng = random.Random(5)
    make = lambda n: [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]
    passage, long = make(30), make(400)
    near = list(long)
    near[200] = "other"
    rows = [make(60) for _ in range(15)]
    rows += [make(20) + passage + make(9), passage, make(3) + passage, long, near, near, long[:390], ["same"] * 90]
    return list(enumerate([" ".join(r) for r in rows] + [None, "", "  \n", "One", "one", "é漢 <|endoftext|> it's Σ 12\t!?"]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return _frame(spark, texts)


@pytest.fixture(scope="module")
def empty(spark):
    return _frame(spark, [])


def _by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_token_ids_equal_the_tokenizer_and_decode_back(docs, texts, empty):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    found = _by_id(bpe.token_digests(docs, bpe.vocabulary_path()))
    for doc_id, text in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[doc_id]["n_tokens"] == len(ids)
        assert found[doc_id]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[doc_id]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.token_digests(empty, bpe.vocabulary_path()).count() == 0


def test_packing_is_gapless_and_holds_every_token(docs, texts, empty):
    library = Tokenizer.from_file(bpe.vocabulary_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack(docs, bpe.vocabulary_path(), capacity=100).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for doc_id, text in texts:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        want = [(i, at, len(ids[at:at + 100]), ids[at:at + 100].tobytes())
                for i, at in enumerate(range(0, len(ids), 100))]
        assert sorted((r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in pieces[doc_id]) == want
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert packing.pack(empty, bpe.vocabulary_path()).count() == 0


def test_equal_texts_keep_the_largest_id(docs, texts, empty):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[text or ""].append(doc_id)
    found = _by_id(exact_copies.find_copies(docs))
    for text, ids in groups.items():
        for doc_id in ids:
            row = found[doc_id]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (max(ids), len(ids), doc_id == max(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.find_copies(empty).count() == 0


def test_repeated_windows_match_a_scan_in_order(docs, texts, empty):
    found, seen = _by_id(repeated_windows.remove_repeats(docs)), set()
    for doc_id, text in texts:
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(window)
        kept = b" ".join(w for w, stays in zip(words, keep) if stays)
        row = found[doc_id]
        assert (row["n_words"], row["n_removed"]) == (len(words), keep.count(False))
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert sum(row["n_removed"] for row in found.values()) > 400
    assert repeated_windows.remove_repeats(empty).count() == 0


def _components_by_brute_force(texts):
    sets = {}
    for doc_id, text in texts:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    component = {doc_id: doc_id for doc_id in sets}
    linked = [(a, b) for a in sets for b in sets
              if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return {doc_id: (len(sets[doc_id]), component[doc_id]) for doc_id in sets}


@pytest.mark.parametrize("limits", [{}, {"bucket_rows": 3, "cluster_weight": 4000}])
def test_similar_documents_match_brute_force(docs, texts, empty, limits):
    found = _by_id(shingle_join.join_similar(docs, percent=85, size=4, **limits))
    want = _components_by_brute_force(texts)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == want
    assert len({component for _, component in want.values()}) < len(want) - 3
    assert shingle_join.join_similar(empty).count() == 0


def test_a_family_of_near_copies_over_many_parts_keeps_every_link(spark):
    """Made-up texts that drift away from one another, so that many pairs of one
    bucket and cluster are just below or above the similarity asked for."""
    rng = random.Random(11)
    base, rows = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(120)], []
    for i in range(240):
        words = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4, 5])):
            words[at] = f"x{rng.randrange(40)}"
        rows.append((i * 7 % 240, " ".join(words)))
    found = _by_id(shingle_join.join_similar(_frame(spark, rows), percent=85, size=4, bucket_rows=25, cluster_weight=30_000))
    want = _components_by_brute_force(rows)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == want
    assert 3 < len({component for _, component in want.values()}) < 200


def test_long_near_copies_link_across_levels_and_other_long_texts_do_not_meet(spark):
    """Made-up texts around the sizes where points gain coordinates; all share an opening."""
    rng = random.Random(12)
    make = lambda n: [f"{rng.choice(WORDS)}{rng.randrange(10_000)}" for _ in range(n)]
    opening, rows = make(40), []
    for size in (1000, 1150, 2100, 4200, 9000):
        text = opening + make(size)
        rows += [text, text[:int(len(text) * 0.87)], opening + make(size)]
    texts = [(i, " ".join(words)) for i, words in enumerate(rows)]
    found = _by_id(shingle_join.join_similar(_frame(spark, texts), percent=85, size=4))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == _components_by_brute_force(texts)
    assert [found[i]["component_id"] for i in range(6)] == [0, 0, 2, 3, 3, 5]
    points = [shingle_join.shingle_set(text, 4) for _, text in texts[-3:]]
    points = np.stack([shingle_join.point(p, shingle_join.GROUPS << shingle_join.level(len(p))) for p in (points[0], points[2])])
    assert shingle_join.CountTree(points, 85).join(shingle_join.Clusters(np.arange(2))) == []


def test_licence_phrases_and_copied_notices(spark, empty):
    notice = licences.TEMPLATES["bsd"]
    found = _by_id(licences.scan_licences(_frame(spark, [
        (0, "Under the MIT License. See MIT-license, or the general public license"), (1, "mit licenses"),
        (2, "words " + notice.upper() + " words"), (3, None), (4, "general public general public license")])))
    assert [(found[i]["n_base"], found[i]["first_word"], found[i]["last_word"], found[i]["base_labels"],
             found[i]["labels"]) for i in range(5)] == [
        (3, 2, 9, "gpl,mit", "gpl,mit"), (0, None, None, "", ""), (0, None, None, "", "bsd"), (0, None, None, "", ""),
        (1, 2, 2, "gpl", "gpl")]
    assert licences.scan_licences(empty).count() == 0


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    points = np.concatenate([base, base[:20] + rng.normal(0, 0.05, (20, 16)), base[:1].repeat(3, 0)])
    rows = [(i, [float(x) for x in p], i % 20 % 3, "x") for i, p in enumerate(points)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, [None] * 16, 0),
           (104, rows[0][1], None), (105, [1.0], 0)]
    frame = spark.createDataFrame(rows + [(*row, "x") for row in odd],
                                  "vec_id long, embedding array<double>, label int, list string")
    found = {r["vec_id"]: r for r in vectors.near_duplicates(frame, block=10, list_size=20).collect()}
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows])
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    assert [found[i]["n_links"] for i in range(len(rows))] == (near.sum(1) - 1).tolist()
    for i in range(len(rows)):
        assert found[i]["component_id"] == np.flatnonzero(near[i])[0] or near[found[i]["component_id"]].sum() > 1
    assert all(found[row[0]]["n_links"] == 0 and found[row[0]]["kept"] for row in odd)
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


def _near_on_sphere(spark, copies):
    """Made-up vectors: 1200 around a sphere, and many near or exact copies of one."""
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(size=(1200, 3)), copies])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)],
                                  "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in vectors.near_duplicates(frame, list_size=10, block=500).collect()}
    return [found[i] for i in range(len(points))], ((points @ points.T >= 0.93).sum(1) - 1).tolist()


def test_no_link_is_lost_around_many_equal_vectors(spark):
    found, want = _near_on_sphere(spark, np.array([[1.0, 2.0, 2.0]]).repeat(1200, 0))
    assert found == want


def test_no_link_is_lost_around_many_nearly_equal_vectors(spark):
    noise = np.random.default_rng(7).normal(0, 0.01, (1200, 3))
    found, want = _near_on_sphere(spark, np.array([[1.0, 2.0, 2.0]]) + noise)
    assert found == want


def test_links_are_counted_without_holding_their_pairs():
    """4000 vectors in one place make 16 million pairs."""
    rng = np.random.default_rng(8)
    points = np.array([1.0, 0, 0, 0]) + rng.normal(0, 0.01, (4000, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    model = vectors.ProductQuantiser(points, 1, 0.1)
    side = pd.DataFrame({"vec_id": range(4000), "copies": 1, "vector": list(points), "list": 0})
    group = pd.concat([side.assign(asks=False), side.assign(asks=True)])
    tracemalloc.start()
    links = vectors._local_links(model, 0.38, 0.93, group)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (links["n_links"] == 3999).all() and (links["reaches"] == 0).all() and len(links) == 4000
    assert most < 200e6


def test_classifiers_tell_held_out_documents_apart(spark):
    """Invented prose of two languages; poor text is shouted, toxic text insults."""
    rng = random.Random(3)
    speech = {"aa": ["tha", "ing", "wer", "ost"], "bb": ["ción", "que", "dor", "ela"]}
    make = lambda lang: " ".join(rng.choice(speech[lang]) + rng.choice(speech[lang]) for _ in range(60))
    rows = []
    for i in range(240):
        lang = "aa" if i % 2 else "bb"
        text, poor, toxic = make(lang), i % 5 == 0, i % 3 == 0
        text = text.upper().replace(" ", "!! ") if poor else text
        rows.append((i, text + (" you are an idiot and a loser, worthless scum" if toxic else ""), None,
                     lang, int(not poor), int(toxic)))
    frame = spark.createDataFrame(rows + [(900, None, None, None, None, None), (901, "12 !", 4, None, None, None)],
                                  "doc_id long, text string, n_chars long, lang string, quality int, toxic int")
    known = frame.where("doc_id < 160")
    pick = lambda name: known.selectExpr("doc_id", f"{name} AS class")
    told = _by_id(language.identify(frame, language.learn_languages(frame, pick("lang"))))
    good = _by_id(quality.score_quality(frame, quality.learn_quality(frame, pick("quality"))))
    bad = _by_id(toxicity.score_toxicity(frame, toxicity.learn_toxicity(frame, pick("toxic"))))
    held_out = [row for row in rows if row[0] >= 160]
    assert np.mean([told[r[0]]["lang_pred"] == r[3] for r in held_out]) > 0.95
    assert np.mean([(good[r[0]]["score"] >= 0.5) == r[4] for r in held_out]) > 0.95
    assert np.mean([(bad[r[0]]["score"] >= 0.7) == r[5] for r in held_out]) > 0.95
    for odd in (900, 901):
        assert told[odd]["lang_pred"] == "und" and told[odd]["rejected"]
        assert 0 <= good[odd]["score"] <= 1 and bad[odd]["score"] < 0.7
    nothing = frame.limit(0)
    labels = nothing.selectExpr("doc_id", "quality AS class")
    assert quality.score_quality(nothing, quality.learn_quality(nothing, labels)).count() == 0
    assert toxicity.score_toxicity(nothing, toxicity.learn_toxicity(nothing, labels)).count() == 0
    assert language.identify(nothing, language.learn_languages(nothing, pick("lang"))).count() == 0


def test_the_margin_does_not_fade_in_long_texts():
    rng = random.Random(9)
    speech = {"aa": ["tha", "ing", "wer", "ost"], "bb": ["ción", "que", "dor", "ela"]}
    make = lambda lang, n: " ".join(rng.choice(speech[lang]) + rng.choice(WORDS) + rng.choice(speech[lang]) for _ in range(n))
    model = language.CompressionClassifier({lang: make(lang, 8000).encode() for lang in speech})
    text = make("aa", 3000)
    short, long = model.classify(text), model.classify(" ".join([text, make("aa", 300_000)]))
    assert short[0] == long[0] == "aa" and long[2] > 0.5 * short[2] > 0.002
    assert model.classify("½ ² 12")[0] == "und"


def test_a_full_cache_keeps_what_is_asked_for_again(monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_ENTRIES", 10)
    computed = []
    cache = bpe.Cache(lambda key: computed.append(key))
    for key in range(40):
        assert cache[key] is None and cache["often"] is None
        assert len(cache) + len(cache.aside) <= 10
    assert computed.count("often") == 1 and len(computed) == 41


def test_pipeline_stages_keep_columns_and_take_effect(spark, texts):
    import corpus_pipeline

    docs = _frame(spark, texts).selectExpr("*", "'xx' AS lang")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, materialize(stage(spark, left, ""))
        assert left.columns == docs.columns, name
        assert left.count() <= before.count()
    ids = {row["doc_id"] for row in left.collect()}
    assert set(range(15)) <= ids and len(ids & {18, 19, 20, 21}) == 1


def test_a_stage_removes_the_files_of_the_one_before(spark, texts):
    import corpus_pipeline
    from panelspark.session import run_folder
    from panelspark.sources import paths

    shared = run_folder(spark, "x").rsplit("/", 1)[0]
    docs = _frame(spark, texts).selectExpr("*", "'xx' AS lang")
    before = set(paths.list_names(spark, shared))
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = materialize(stage(spark, docs, ""))
        sizes.append(len(set(paths.list_names(spark, shared)) - before))
    assert docs.count() > 0 and sizes[3] < sizes[2]


def test_stages_send_long_texts_to_python_in_small_batches(spark):
    import corpus_pipeline

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    @corpus_pipeline._stage
    def stage(spark, docs, data_dir):
        return materialize(docs.mapInArrow(sizes, "bytes long"))

    before = spark.conf.get(BATCH_BYTES, None)
    docs = spark.range(0, 40, 1, 1).selectExpr("id AS doc_id", "repeat('word ', 100000) AS text")
    found = [row["bytes"] for row in stage(spark, docs, "").collect()]
    assert sum(found) > 20_000_000 and max(found) < 3_000_000
    assert spark.conf.get(BATCH_BYTES, None) == before


def test_python_workers_free_an_encoder_when_other_work_follows(spark):
    docs = spark.range(0, 64, 1, 16).selectExpr("id AS doc_id", "'some words' AS text")
    assert packing.token_pieces(docs, bpe.vocabulary_path(), 4096, 1).count() == 64

    def held(doc_id):
        yield (bpe.encoder.cache_info().currsize,)

    assert {row["held"] for row in flat_map(docs, ["doc_id"], "held int", held).collect()} == {0}


def test_documents_stay_when_no_language_is_known(spark, docs):
    import corpus_pipeline

    unnamed = docs.selectExpr("*", "CAST(NULL AS string) AS lang")
    assert dict(corpus_pipeline.STAGES)["language"](spark, unnamed, "").count() == docs.count()


def test_one_row_of_each_text_is_left_when_ids_repeat_or_are_missing(spark):
    import corpus_pipeline

    rows = [(1, "stored twice"), (1, "stored twice"), (None, "no id"), (None, "no id"), (None, "one id"), (2, "one id"),
            (3, "alone"), (4, None), (5, "")]
    docs = spark.createDataFrame([(*row, "xx", i) for i, row in enumerate(rows)],
                                 "doc_id long, text string, lang string, locator int")
    left = dict(corpus_pipeline.STAGES)["exact copies"](spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((row["text"], row["doc_id"]) for row in left.collect()) == [
        ("", 5), ("alone", 3), ("no id", None), ("one id", 2), ("stored twice", 1)]


def test_last_stage_returns_the_sequences_themselves(spark, docs, texts):
    import corpus_pipeline

    library = Tokenizer.from_file(bpe.vocabulary_path())
    rows = sorted(corpus_pipeline.STAGES[-1][1](spark, docs, "").collect(), key=lambda row: row["offset"])
    sequences = defaultdict(bytes)
    for row in rows:
        sequences[row["sequence_id"]] += row["ids"]
    for row in rows:
        ids = library.encode(dict(texts)[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        packed = np.frombuffer(sequences[row["sequence_id"]], "<u4")
        assert packed[row["offset"]:row["offset"] + len(ids)].tolist() == ids
    assert len(rows) == len(texts)
