"""Near-duplicate join on word shingles with a count-vector R-tree.

Each document is the set of its shingle hashes. Hashes fall into groups by their
last bits, and the number in each group makes the document a point. Two sets
can't share more than the sum of the smaller counts, so whole tree nodes, whose
largest counts bound all their points, drop out without a look at their sets.

At scale the tree is built per shingle bucket: sets as similar as asked for
share one of their first hashes in any fixed order, so documents meet in the
buckets of those. The order puts the corpus's most frequent shingles last, so a
passage that many documents quote doesn't bring them all together.
What a bucket's tree lets through is clustered, and inside a cluster the pairs
that survive the bound are verified on their whole sets.

Buckets and clusters have no largest size. Large ones are cut into parts, which
are joined each on its own first; a few members that visit every part connect
the parts of a family of near-copies. Only members still outside the largest
component then meet all other parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import flat_map
from panelspark.llm.components import connected_components
from panelspark.llm.shingles import ngram_hashes
from panelspark.session import materialize

#: Least coordinates of a point in a bucket, and those in a cluster, where the sets are at hand.
GROUPS, FINE_GROUPS = 128, 1024
LEAF = 32
#: Members of a large bucket or cluster that visit all its parts, about.
VISITORS = 8
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case.
    Fewer words count as one run; no words give the empty set."""
    words = (text or "").encode().translate(_LOWER).split()
    return np.unique(ngram_hashes(words, max(1, min(size, len(words)))).view(np.int64))


def point(shingles: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    return np.bincount(shingles & (groups - 1), minlength=groups).astype(np.int32)


def level(n_shingles: int) -> int:
    """How often the coordinates of a point double, so that groups stay small: the
    counts of large groups are alike whatever the texts."""
    return max(0, (n_shingles // (4 * GROUPS)).bit_length() - 1)


def fold(points: list[bytes], groups: int) -> np.ndarray:
    """Points of ``groups`` coordinates, made of those with as many or more."""
    if all(len(p) == 2 * groups for p in points):
        return np.frombuffer(b"".join(points), np.uint16).reshape(-1, groups).astype(np.int32)
    return np.stack([np.frombuffer(p, np.uint16).reshape(-1, groups).sum(0, dtype=np.int32) for p in points])


def first_shingles(shingles: np.ndarray, percent: int, frequent: np.ndarray) -> np.ndarray:
    """As many hashes as a set must show so that any set sharing ``percent`` of
    their union shows one of them too. Frequent ones come last."""
    n = len(shingles)
    late = np.isin(shingles, frequent)
    return np.concatenate([shingles[~late], shingles[late]])[:n - -(-percent * n // 100) + 1 if n else 0]


def frequent_shingles(docs: DataFrame, percent: int, size: int, tracked: int = 65_536, most: int = 5000) -> np.ndarray:
    """Shingles that more than one in 500 documents shows among twice its first
    ones. All documents are read; the sketch that counts has a fixed size, and
    what it misses costs time, not links."""
    def run(doc_id, text):
        shingles = shingle_set(text, size)
        yield (shingles[:2 * len(first_shingles(shingles, percent, shingles[:0]))],)

    shown = flat_map(docs, ["doc_id", "text"], "shown array<long>", run)
    top = shown.select(F.explode("shown").alias("shingle")).agg(
        F.expr(f"approx_top_k(shingle, {most}, {tracked})").alias("top")).first()["top"]
    least = docs.count() / 500
    return np.array(sorted(row["item"] for row in top or [] if row["count"] > least), np.int64)


class Clusters:
    """Union-find over positions, with every position's root at hand. Positions
    with equal labels are connected from the start."""

    def __init__(self, labels: np.ndarray):
        self.root = np.unique(labels, return_inverse=True)[1]
        self.members: dict[int, list[int]] = {}
        for i, root in enumerate(self.root.tolist()):
            self.members.setdefault(root, []).append(i)

    def join(self, a: int, b: int) -> bool:
        a, b = int(self.root[a]), int(self.root[b])
        if a == b:
            return False
        if len(self.members[a]) < len(self.members[b]):
            a, b = b, a
        moved = self.members.pop(b)
        self.root[moved] = a
        self.members[a] += moved
        return True


class CountTree:
    """Points in leaves of similar size, each leaf with the largest count per
    group and the smallest set size of its points."""

    def __init__(self, points: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.argsort(points.sum(1), kind="stable")
        self.points = points[self.order]
        self.sizes = self.points.sum(1)
        self.starts = np.arange(0, len(points), LEAF)
        self.top = np.maximum.reduceat(self.points, self.starts)
        self.least = self.sizes[self.starts]

    def _near(self, a: np.ndarray, sizes_a: np.ndarray, b: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
        """Whether the counts allow the overlap that similar sets of these sizes need."""
        return (100 + self.percent) * np.minimum(a, b).sum(-1) >= self.percent * (sizes_a + sizes_b)

    def join(self, clusters: Clusters, similar=None) -> list[tuple[int, int]]:
        """Connect points whose pairs pass the bound and, if given, the test
        ``similar``. Pairs already connected are skipped. Returns the links made."""
        links = []
        for i, start in enumerate(self.starts):
            leaf = slice(start, start + LEAF)
            for j in i + np.flatnonzero(self._near(self.top[i], self.least[i], self.top[i:], self.least[i:])):
                other = slice(self.starts[j], self.starts[j] + LEAF)
                apart = clusters.root[self.order[leaf]][:, None] != clusters.root[self.order[other]]
                if not apart.any():
                    continue
                near = self._near(self.points[leaf][:, None], self.sizes[leaf][:, None],
                                  self.points[other], self.sizes[other])
                for a, b in zip(*np.nonzero(near & apart)):
                    a, b = int(self.order[start + a]), int(self.order[other.start + b])
                    if clusters.root[a] != clusters.root[b] and (similar is None or similar(a, b)):
                        clusters.join(a, b)
                        links.append((a, b))
        return links


def _possible_links(percent: int):
    """Pairs of each bucket whose points allow the similarity, as far as they connect."""
    def joined(bounds: np.ndarray, ids: np.ndarray, roots: np.ndarray, points: np.ndarray) -> list[np.ndarray]:
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]  # most buckets hold two documents
        overlap = np.minimum(points[pairs], points[pairs + 1]).sum(1)
        near = (100 + percent) * overlap >= percent * (points[pairs].sum(1) + points[pairs + 1].sum(1))
        links = [np.stack([ids[pairs[near]], ids[pairs[near] + 1]], 1)]
        for start, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
            bucket = slice(start, start + size)
            found = CountTree(points[bucket], percent).join(Clusters(roots[bucket]))
            links.append(ids[bucket][np.array(found, int).reshape(-1, 2)])
        return links

    def run(bounds: np.ndarray, ids: np.ndarray, roots: np.ndarray, content: pa.Array) -> list[np.ndarray]:
        points, sizes, links = np.array(content.to_pylist(), object), np.diff(bounds), []
        groups = np.minimum.reduceat(np.array([len(p) // 2 for p in points]), bounds[:-1])
        for width in np.unique(groups):
            rows = np.repeat(groups == width, sizes)
            links += joined(np.append(0, np.cumsum(sizes[groups == width])), ids[rows], roots[rows],
                            fold(points[rows].tolist(), width))
        return links
    return run


def _verified_links(percent: int, size: int):
    """Pairs of each cluster whose sets are as similar as asked for, as far as they connect."""
    def run(bounds: np.ndarray, ids: np.ndarray, roots: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
        links = []
        for start, end in zip(bounds[:-1], bounds[1:]):
            sets = [shingle_set(text.as_py(), size) for text in texts[start:end]]

            def similar(a: int, b: int) -> bool:
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                return 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared)

            tree = CountTree(np.stack([point(s, FINE_GROUPS) for s in sets]), percent)
            found = tree.join(Clusters(roots[start:end]), similar)
            links.append(ids[start:end][np.array(found, int).reshape(-1, 2)])
        return links
    return run


def _by_key(link: Callable[..., list[np.ndarray]]):
    """Call ``link`` on runs of whole groups of rows that come sorted by key."""
    def linked(table: pa.Table) -> pa.RecordBatch:
        keys, ids, roots = (table[name].to_numpy() for name in ("key", "doc_id", "root"))
        bounds = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
        found = np.unique(np.concatenate(link(bounds, ids, roots, table["content"].combine_chunks())), axis=0)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["key"].to_numpy()
            last = int(np.argmax(keys == keys[-1]))
            if last or (held and held[-1]["key"][-1].as_py() != keys[0]):
                ready = pa.Table.from_batches([*held, batch.slice(0, last)])
                held = []
                yield linked(ready)
            held.append(batch.slice(last))
        if held:
            yield linked(pa.Table.from_batches(held))
    return run


def _links_in_groups(members: DataFrame, content: DataFrame, link: Callable[..., list[np.ndarray]]) -> DataFrame:
    """Links that connect the members of each group as all their links would.

    ``members`` (stored) has doc_id, group, rows (the group's size) and parts, the number of
    tasks that the group needs; ``content`` has doc_id and what ``link`` compares.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    visits = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("rows")) < VISITORS
    upto = lambda count: F.sequence(F.lit(0).cast("long"), count - 1)

    def compare(dealt: DataFrame) -> DataFrame:
        return materialize(dealt.join(content, "doc_id").select("key", "doc_id", "root", "content")
                           .repartition("key").sortWithinPartitions("key", "doc_id")
                           .mapInArrow(_by_key(link), "a long, b long"))

    links = compare(members.withColumn("part", F.explode(
        F.when((F.col("parts") > 1) & visits, upto(F.col("parts"))).otherwise(F.array(own))))
        .select("doc_id", F.col("doc_id").alias("root"), F.xxhash64("group", "part").alias("key")))
    large = members.where("parts > 1")
    if large.isEmpty():
        return links

    roots = connected_components(links).withColumnRenamed("id", "doc_id")
    large = materialize(large.join(roots, "doc_id", "left").withColumn("root", F.coalesce("component_id", "doc_id"))
                        .drop("component_id"))
    outside = (large.groupBy("group", "root").agg(F.count("*").alias("held"), F.first("rows").alias("rows"),
                                                  F.first("parts").alias("parts"))
               .groupBy("group").agg(F.max_by("root", F.struct("held", "root")).alias("main"),
                                     F.ceil((F.first("rows") - F.max("held")) * F.first("parts") / F.first("rows"))
                                     .alias("outer_parts")).where("outer_parts > 0"))
    cell = lambda outer, part: F.struct(outer.cast("long").alias("outer"), part.cast("long").alias("part"))
    as_any = F.transform(upto(F.col("outer_parts")), lambda outer: cell(outer, own))
    as_outer = F.transform(upto(F.col("parts")), lambda part: cell(F.pmod(F.xxhash64("doc_id"), F.col("outer_parts")), part))
    cells = F.when(F.col("root") == F.col("main"), as_any).otherwise(F.array_union(as_any, as_outer))
    return links.union(compare(large.join(outside, "group").withColumn("cell", F.explode(cells))
                               .select("doc_id", "root", F.xxhash64("group", "cell").alias("key"))))


def join_similar(docs: DataFrame, percent: int = 80, size: int = 5, bucket_rows: int = 20_000,
                 cluster_weight: int = 2_000_000) -> DataFrame:
    """Link documents whose shingle sets share at least ``percent`` per cent of
    their union, and return every document's component.

    Returns one row per doc_id: doc_id, n_shingles (set size) and component_id,
    the smallest doc_id reachable by links, itself included. NULL and wordless
    texts have no shingles and link with nothing. Rows with a NULL doc_id form a
    component with a NULL id each. A repeated doc_id must repeat its text. Other
    columns are ignored.

    Equal sets are joined by digest, so copies cost one row each. One task holds
    about ``bucket_rows`` points (fewer of long texts), or clustered documents of ``cluster_weight``
    shingles, their points included; larger buckets and clusters take more tasks.
    """
    frequent = frequent_shingles(docs, percent, size)

    def survey(doc_id, text):
        shingles = shingle_set(text, size)
        # Similar sets have at least this share of the size, so they meet on the smaller one's level.
        own, least = level(len(shingles)), level(-(-percent * len(shingles) // 100))
        yield (doc_id, len(shingles), xxhash.xxh3_128_hexdigest(shingles.tobytes()),
               first_shingles(shingles, percent, frequent), list(range(least, own + 1)),
               point(shingles, GROUPS << own).astype(np.uint16).tobytes())

    surveyed = materialize(flat_map(
        docs, ["doc_id", "text"],
        "doc_id long, n_shingles long, digest string, first array<long>, levels array<int>, point binary", survey).withColumn("row", F.monotonically_increasing_id()))
    sets = surveyed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = materialize(sets.groupBy("digest").agg(F.min(F.struct("doc_id", "row")).alias("first"))
                        .select("digest", F.col("first.doc_id").alias("first_id"), "first.row"))
    classes = sets.select("doc_id", "digest").join(first, "digest").select("doc_id", "first_id")
    distinct = sets.join(first, "row", "left_semi")

    # Near-copies share many buckets; of buckets with the same members, one is enough.
    shown = (distinct.select("doc_id", "first", F.explode("levels").alias("level"))
             .select("doc_id", "level", F.explode("first").alias("shingle"))
             .select("doc_id", "level", F.xxhash64("shingle", "level").alias("group")))
    same_members = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"members{i}") for i in range(2)]
    buckets = (shown.groupBy("group").agg(F.count("*").alias("rows"), F.first("level").alias("level"), *same_members)
               .where("rows > 1").groupBy("level", "rows", "members0", "members1").agg(F.min("group").alias("group"))
               .select("group", "rows", F.ceil(F.col("rows") * F.pow(F.lit(2), "level") / bucket_rows).alias("parts")))
    possible = _links_in_groups(materialize(shown.drop("level").join(buckets, "group")),
                                distinct.select("doc_id", F.col("point").alias("content")), _possible_links(percent))

    clusters = (connected_components(possible).withColumnRenamed("id", "doc_id").withColumnRenamed("component_id", "group")
                .join(distinct.select("doc_id", "n_shingles"), "doc_id"))
    sizes = clusters.groupBy("group").agg(F.count("*").alias("rows"), F.ceil(
        F.sum(F.col("n_shingles") + FINE_GROUPS) / cluster_weight).alias("parts"))
    members = materialize(clusters.join(sizes, "group").select("doc_id", "group", "rows", "parts"))
    links = _links_in_groups(members, docs.select("doc_id", F.col("text").alias("content")), _verified_links(percent, size))
    components = connected_components(links.union(classes.select("doc_id", "first_id")))
    return (surveyed.select("doc_id", "n_shingles")
            .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
