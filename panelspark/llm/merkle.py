"""Merkle manifest of a dataset: a digest of every row, a tree of digests per
source, and a tree over the sources.

The tree is persistent: a changed leaf makes a new version that shares every node
but the ancestors of that leaf, which are copied. A tree is built in aligned blocks
of up to 2187 nodes, whose tops are the leaves of the tree above. A version is made
inside its block and goes on upwards with the nodes beside the block's path, which
are few, so no task ever holds a whole source.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.batches import flat_map
from panelspark.session import materialize

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Nodes that form a parent.
ARITY = 3
#: Digests left and right of a node within its run, joined, from the bottom up.
STEPS = "array<struct<before: string, after: string>>"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class Node(NamedTuple):
    """A node that never changes, so versions of a tree can share it."""

    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(_digest("".join(child.digest for child in children)), children)


def grow(leaves: list[str], levels: int | None = None) -> Node:
    """The tree over the leaves: ``levels`` high, or as high as one node needs."""
    nodes, height = [Node(leaf) for leaf in leaves], 0
    while len(nodes) > 1 if levels is None else height < levels:
        nodes = [parent(tuple(nodes[i:i + ARITY])) for i in range(0, len(nodes), ARITY)]
        height += 1
    return nodes[0]


def _height(top: Node) -> int:
    return 1 + _height(top.children[0]) if top.children else 0


def path(top: Node, leaf: int) -> list[tuple[Node, int]]:
    """The nodes from the top down to a leaf's parent, each with the place of the
    child that leads on."""
    steps, width = [], ARITY ** _height(top)
    while top.children:
        width //= ARITY
        place, leaf = divmod(leaf, width)
        steps.append((top, place))
        top = top.children[place]
    return steps


def version(steps: list[tuple[Node, int]], digest: str) -> Node:
    """The top of a new version whose leaf at the end of ``steps`` is ``digest``.
    Only the leaf's ancestors are copied."""
    node = Node(digest)
    for old, place in reversed(steps):
        node = parent((*old.children[:place], node, *old.children[place + 1:]))
    return node


def _beside(steps: list[tuple[Node, int]]) -> list[dict[str, str]]:
    join = lambda nodes: "".join(node.digest for node in nodes)
    return [{"before": join(old.children[:place]), "after": join(old.children[place + 1:])}
            for old, place in reversed(steps)]


def fold(digest: str, steps: list[dict[str, str]]) -> str:
    """The top reached from a node with the digests beside its path."""
    for step in steps:
        digest = _digest(step["before"] + digest + step["after"])
    return digest


def leaf_digest(text: Column) -> Column:
    """Digest of a row's fields, each after its length in bytes, with ``text`` as its text."""
    def part(column: Column) -> Column:
        value = column.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(text if name == "text" else F.col(name)) for name in FIELDS]), 256)


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in the given order (``rank``) and add
    their number (``size``). Rows are dealt by range, so many tasks number a large
    tree. The order must tell all rows apart."""
    dealt = materialize(
        nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
             .select("tree", "part", F.sum("n").over(whole).alias("size"),
                     (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return dealt.join(parts, ["tree", "part"]).withColumn("rank", F.col("place") + F.col("shift"))


def _blocks(nodes: DataFrame, levels: int, *carried: str) -> DataFrame:
    """Nodes (tree, rank, size, node) gathered in aligned blocks."""
    own = F.struct("rank", "node", *carried)
    return materialize(nodes.groupBy("tree", F.floor(F.col("rank") / ARITY ** levels).alias("block"))
                       .agg(F.first("size").alias("size"), F.array_sort(F.collect_list(own)).alias("nodes")))


def _tree(nodes: list[dict], size: int, levels: int) -> Node:
    """The tree of one block. If its source has more blocks, all are equally high."""
    return grow([node["node"] for node in nodes], levels if size > ARITY ** levels else None)


def _tops(blocks: DataFrame, levels: int) -> DataFrame:
    """The blocks' tops as nodes of the tree above."""
    def run(tree, block, size, nodes):
        yield tree, block, -(-size // ARITY ** levels), _tree(nodes, size, levels).digest

    return materialize(flat_map(blocks, ["tree", "block", "size", "nodes"],
                                "tree string, rank long, size long, node string", run))


def _paths(nodes: DataFrame, levels: int) -> DataFrame:
    """For every node (tree, rank, size, node) its ``steps`` to the top of its tree,
    and that ``top``."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "rank", F.array().cast(STEPS).alias("steps"), F.col("node").alias("top"))
    blocks = _blocks(nodes, levels)
    above = _paths(_tops(blocks, levels), levels).withColumnRenamed("rank", "block")

    def run(tree, size, nodes, steps, top):
        block = _tree(nodes, size, levels)
        for place, node in enumerate(nodes):
            yield tree, node["rank"], _beside(path(block, place)) + steps, top

    return materialize(flat_map(blocks.join(above, ["tree", "block"]), ["tree", "size", "nodes", "steps", "top"],
                                f"tree string, rank long, steps {STEPS}, top string", run))


def manifest(docs: DataFrame, changed: Column | None = None, levels: int = 7) -> DataFrame:
    """The manifest entry of every row, and the version that a changed text makes.

    Rows of a source stand in order of ``doc_id``; every three neighbours form a
    parent until one node is left, the source's ``subroot``. Subroots, ordered by
    source, form ``root`` likewise. Returned per row: doc_id, leaf, subroot, root,
    ``steps`` (the digests beside the path from leaf to root, which prove the row
    against the root) and ``version_root``, the root of the version in which the row
    has the text ``changed``, by default its own. Blocks are ``levels`` high.

    A NULL field differs from an empty one; rows without a source form a tree that
    stands first. Repeated rows are leaves of their own; equal or missing ids are
    ordered by leaf. An empty table gives no rows, and columns other than the five
    digested ones are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    text = F.col("text")
    leaves = materialize(docs.select(
        "doc_id", tree.alias("tree"), leaf_digest(text).alias("node"),
        leaf_digest(text if changed is None else changed).alias("changed"), F.monotonically_increasing_id().alias("locator")))
    blocks = _blocks(_ranked(leaves, ["doc_id", "node", "locator"]), levels, "doc_id", "changed")
    in_source = _paths(_tops(blocks, levels), levels)

    subroots = _ranked(in_source.where("rank = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("top").alias("node")), ["source"])
    to_root = subroots.join(_paths(subroots, levels), ["tree", "rank"]).select(
        F.col("source").alias("tree"), F.col("steps").alias("last_steps"), F.col("top").alias("root"))
    above = in_source.join(to_root, "tree").select(
        "tree", F.col("rank").alias("block"), F.concat("steps", "last_steps").alias("steps"),
        F.col("top").alias("subroot"), "root")

    def run(size, nodes, steps, subroot, root):
        block = _tree(nodes, size, levels)
        for place, node in enumerate(nodes):
            own = path(block, place)
            yield (node["doc_id"], node["node"], subroot, root, _beside(own) + steps,
                   fold(version(own, node["changed"]).digest, steps))

    return flat_map(blocks.join(above, ["tree", "block"]), ["size", "nodes", "steps", "subroot", "root"],
                    f"doc_id long, leaf string, subroot string, root string, steps {STEPS}, version_root string", run)


def tampering_report(docs: DataFrame, changed: Column, levels: int = 7) -> DataFrame:
    """Whether the manifest tells that a text was changed: per row doc_id, leaf,
    subroot, root, a digest of the proof, the root folded from the changed row, and
    whether that is the true root. Rows whose text stayed the same verify."""
    beside = F.transform("steps", lambda step: F.concat(step["before"], step["after"]))
    return manifest(docs, changed, levels).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"),
        F.col("version_root").alias("folded_root"), (F.col("version_root") == F.col("root")).alias("verified"))
