"""Near-duplicate embeddings by product quantisation.

A coarse quantiser deals unit vectors into inverted lists; what is left after
subtracting the list's centre is coded per subspace. A query visits its nearest
lists of the same label, sums table entries to get its distance to each coded
vector, and computes the exact cosine where that distance leaves room for a
link: a vector is at most its own coding error away from its code.

Equal vectors are indexed once, with their number. Lists whose centres nearly
coincide are one list, so that a dense group doesn't use up a query's visits;
what makes a list long is dealt out in blocks instead.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.batches import flat_map
from panelspark.llm.components import connected_components
from panelspark.session import materialize

SUBSPACES, CODES = 8, 16


def _centres(points: np.ndarray, n: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """k-means; a centre that loses all its points stays where it was."""
    centres = points[np.random.default_rng(seed).choice(len(points), min(n, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        sums, sizes = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(1)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _distances(points, centres).argmin(1)


def _apart(points: np.ndarray, centres: np.ndarray, gap: float) -> np.ndarray:
    """The centres that have points, largest first, without those closer than
    ``gap`` to one that stays."""
    sizes = np.bincount(_nearest(points, centres), minlength=len(centres))
    near = _distances(centres, centres) < gap ** 2
    stays = []
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i] and not near[i, stays].any():
            stays.append(i)
    return centres[stays]


def unit_vector(components: list | None) -> np.ndarray | None:
    """The vector at length one, or None if it is NULL, zero or not all finite."""
    if not components or None in components:
        return None
    vector = np.array(components, float)
    length = np.linalg.norm(vector)
    return vector / length if np.isfinite(length) and length > 0 else None


class ProductQuantiser:
    def __init__(self, sample: np.ndarray, lists: int, gap: float):
        sample = np.unique(sample, axis=0)
        self.lists = _apart(sample, _centres(sample, lists), gap)
        rest = sample - self.lists[_nearest(sample, self.lists)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.codebooks = [_centres(rest[:, part], CODES) for part in self.parts]

    def encode(self, points: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
        """Residual codes within list ``at``, and each vector's coding error."""
        rest = points - self.lists[at]
        codes = np.stack([_nearest(rest[:, p], book) for p, book in zip(self.parts, self.codebooks)], 1)
        coded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.codebooks)], 1)
        return codes, np.linalg.norm(rest[:, np.concatenate(self.parts)] - coded, axis=1)

    def distances(self, queries: np.ndarray, codes: np.ndarray, at: int) -> np.ndarray:
        """Distance of each query to each coded vector, by table look-up."""
        rest, total = queries - self.lists[at], np.zeros((len(queries), len(codes)))
        for i, (part, book) in enumerate(zip(self.parts, self.codebooks)):
            total += _distances(rest[:, part], book)[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give positions linked by ``a`` and ``b`` one root, the smallest of theirs."""
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _local_links(model: ProductQuantiser, reach: float, threshold: float, group: pd.DataFrame) -> pd.DataFrame:
    """Links between a block of queries and a block of a list's stored vectors:
    per linked vector the number of vectors it links with (queries only) and the
    smallest id that it reaches within the blocks."""
    asks, at = group["asks"].to_numpy(), int(group["list"].iloc[0])
    if asks.all() or not asks.any():
        return pd.DataFrame({"vec_id": [], "reaches": [], "n_links": []}, dtype="int64")
    vectors, copies = np.stack(group["vector"].to_list()), group["copies"].to_numpy()[~asks]
    points, queries = vectors[~asks], vectors[asks]
    codes, errors = model.encode(points, at)
    ids, places = np.unique(group["vec_id"].to_numpy(), return_inverse=True)
    own, stored = places[asks], places[~asks]
    root, n_links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    for start in range(0, len(queries), 512):
        rows, columns = np.nonzero(model.distances(queries[start:start + 512], codes, at) <= reach + errors)
        rows += start
        for step in range(0, len(rows), 100_000):
            r, c = rows[step:step + 100_000], columns[step:step + 100_000]
            close = (np.einsum("ij,ij->i", queries[r], points[c]) >= threshold) & (own[r] != stored[c])
            r, c = r[close], c[close]
            np.add.at(n_links, own[r], copies[c])
            root = _merge(root, own[r], stored[c])
    linked = (n_links > 0) | (root != np.arange(len(ids)))
    return pd.DataFrame({"vec_id": ids, "reaches": ids[root], "n_links": n_links})[linked]


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, probes: int = 24, sample: int = 20_000,
                    list_size: int = 400, block: int = 4000) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per vector: vec_id, n_links, component_id (smallest vec_id
    reachable, itself included) and kept (vec_id = component_id). Vectors with a
    NULL label, and those that are NULL, zero, of another length than most, or
    hold NULL or non-finite components, link with nothing. Repeated vec_ids count
    as one vector. Other columns are ignored.

    The quantiser is fitted on at most ``sample`` distinct vectors; every distinct
    vector is indexed and asks its ``probes`` nearest lists. Over ``block`` vectors,
    those of a list and those that ask it are split, and each pair of parts is
    compared on its own.
    """
    reach = math.sqrt(max(0, 2 - 2 * threshold)) + 1e-6

    def unit(vec_id, label, embedding):
        vector = unit_vector(embedding)
        if vector is not None:
            yield vec_id, label, xxhash.xxh3_128_hexdigest((vector + 0.0).tobytes()), vector

    units = materialize(flat_map(vectors.where("vec_id IS NOT NULL AND label IS NOT NULL")
                                 .selectExpr("vec_id", "CAST(label AS STRING) AS label", "embedding")
                                 .dropDuplicates(["vec_id"]),
                                 ["vec_id", "label", "embedding"],
                                 "vec_id long, label string, digest string, vector array<double>", unit))
    everything = vectors.where("vec_id IS NOT NULL").select("vec_id").distinct()
    sizes = units.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                                 F.lit(True).alias("kept"))
    units = units.where(F.size("vector") == sizes[0]["n"])
    groups = materialize(units.groupBy("label", "digest")
                         .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    distinct = materialize(units.join(groups.select(F.col("first_id").alias("vec_id"), "copies"), "vec_id")
                           .select("vec_id", "label", "copies", "vector"))
    drawn = np.array([row["vector"] for row in distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
                      .select("vector").collect()])
    model = ProductQuantiser(drawn, max(1, min(2048, distinct.count() // list_size)), reach / 2)

    def nearest_lists(vec_id, label, copies, vector):
        order = np.argsort(_distances(np.array([vector]), model.lists)[0], kind="stable")
        yield vec_id, label, copies, vector, order[:probes].tolist()

    row = ["vec_id", "label", "copies", "vector"]
    listed = materialize(flat_map(distinct, row, "vec_id long, label string, copies long, vector array<double>, "
                                  "lists array<int>", nearest_lists))
    stored = listed.select(*row, F.col("lists")[0].alias("list"), F.lit(False).alias("asks"))
    asking = listed.select(*row, F.explode("lists").alias("list"), F.lit(True).alias("asks"))
    parts = F.ceil(F.count("*") / block)
    blocks = (stored.groupBy("label", "list").agg(parts.alias("stored_parts"))
              .join(asking.groupBy("label", "list").agg(parts.alias("asking_parts")), ["label", "list"]))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each vector in one part of its side, once for every part of the other."""
        return (side.join(blocks, ["label", "list"])
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_parts")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)))
                .drop("stored_parts", "asking_parts"))

    found = materialize(
        dealt(stored, "stored", "asking").unionByName(dealt(asking, "asking", "stored"))
        .groupBy("label", "list", "stored", "asking")
        .applyInPandas(lambda group: _local_links(model, reach, threshold, group), "vec_id long, reaches long, n_links long"))
    components = (connected_components(found.select(F.col("vec_id").alias("a"), F.col("reaches").alias("b")))
                  .withColumnRenamed("id", "first_id"))
    counts = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("n_links").alias("others"))
    results = (groups.join(counts, "first_id", "left").join(components, "first_id", "left")
               .select("label", "digest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "first_id").alias("component_id")))
    linked = units.select("vec_id", "label", "digest").join(results, ["label", "digest"])
    component = F.coalesce("component_id", "vec_id")
    return (everything.join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))
