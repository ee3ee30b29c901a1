"""A manifest that proves, row by row, what a dataset held.

Every row has a digest.  Digests are the leaves of a tree in which eight neighbours have
one parent, and the root stands for the whole dataset.  A row's witness holds the digests
beside its path to the root: whoever knows the root can check the row with its witness
alone, without the other rows.

Witnesses are made while rows are appended.  An open subtree keeps the witnesses of all
rows below it; once its last neighbour is complete, they grow by one step.  Rows are
appended in aligned blocks, each in a task of its own, and the roots of blocks are
appended to the next tree in the same way, so no task sees more than one block.
"""
from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltlake.llm.positions import add_positions
from voltlake.session import cut_lineage

#: Neighbours with one parent.
ARITY = 8
#: Levels that one task builds at a time: it holds 8 ** 4 rows.
BLOCK_LEVELS = 4

_WITNESS = "array<struct<left:string,right:string>>"
_NODE = "tree string, position bigint, size bigint, digest string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` leaves; a lone leaf is its own root."""
    found = 0
    while size > 1:
        size, found = -(-size // ARITY), found + 1
    return found


class OpenTree:
    """A tree that grows to the right; each leaf's witness is extended when its neighbours are complete."""

    def __init__(self):
        self.runs: list[list] = [[]]  # on each level, the nodes without a parent and the witnesses below each

    def append(self, leaf: str) -> list[tuple[str, str]]:
        """Adds a leaf and returns its witness, which grows later on: digests to its left and right, level by level."""
        witness: list = []
        self._place(0, leaf, [witness])
        return witness

    def _place(self, level: int, node: str, below: list) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((node, below))
        if len(self.runs[level]) == ARITY:
            self._join(level)

    def _join(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        nodes = [node for node, _ in run]
        for i, (_, below) in enumerate(run):
            step = "".join(nodes[:i]), "".join(nodes[i + 1:])
            for witness in below:
                witness.append(step)
        self._place(level + 1, digest("".join(nodes)), [w for _, below in run for w in below])

    def close(self, height: int) -> str:
        """Completes the subtrees below ``height``, where one node is left, and returns that node."""
        for level in range(height):
            if self.runs[level]:
                self._join(level)
        return self.runs[height][0][0]


def _append_block(nodes: pa.Table, height: int) -> tuple[pa.Table, list, str, int]:
    """Appends a block's nodes in order: the sorted nodes, their witnesses, the block's root, blocks in the tree."""
    nodes = nodes.sort_by("position")
    size = nodes.column("size")[0].as_py()
    tree = OpenTree()
    witnesses = [tree.append(leaf) for leaf in nodes.column("digest").to_pylist()]
    blocks = -(-size // ARITY ** height)
    return nodes, witnesses, tree.close(height if blocks > 1 else levels(size)), blocks


def _root_of_block(nodes: pa.Table, height: int) -> pa.Table:
    nodes, _, root, blocks = _append_block(nodes, height)
    place = nodes.column("position")[0].as_py() // ARITY ** height
    return pa.table({"tree": pa.array([nodes.column("tree")[0].as_py()], pa.string()), "position": [place],
                     "size": [blocks], "digest": [root]})


def _extend_witnesses(nodes: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Witnesses of a block's nodes up to its root, and from there on that of the block."""
    nodes, witnesses, _, _ = _append_block(nodes, height)
    beyond = [(step["left"], step["right"]) for step in above.column("witness")[0].as_py()]
    steps = [step for witness in witnesses for step in (*witness, *beyond)]
    ends, count = [0], 0
    for witness in witnesses:
        count += len(witness) + len(beyond)
        ends.append(count)
    pairs = pa.StructArray.from_arrays(
        [pa.array([s[0] for s in steps], pa.string()), pa.array([s[1] for s in steps], pa.string())], names=["left", "right"])
    nodes = nodes.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above.column(name)[0].as_py()] * nodes.num_rows, pa.string()))
    return nodes


def _grow(nodes: DataFrame, height: int, top: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Adds ``witness``, ``subroot`` and ``root`` to nodes of one level; ``top`` does so for the last node of each tree."""
    block = F.expr(f"position div {ARITY ** height}").alias("block")
    plain = nodes.select("tree", "position", "size", "digest")
    closed = cut_lineage(plain.groupBy("tree", block).applyInArrow(lambda n: _root_of_block(n, height), _NODE))
    above = top(closed) if closed.where("size > 1").isEmpty() else _grow(closed, height, top)
    added = StructType.fromDDL(f"witness {_WITNESS}, subroot string, root string")
    return nodes.groupBy("tree", block).cogroup(
        above.select("tree", "position", "witness", "subroot", "root").groupBy("tree", "position")).applyInArrow(
        lambda n, a: _extend_witnesses(n, a, height), StructType([*nodes.schema, *added]))


def _join_trees(subroots: DataFrame, height: int) -> DataFrame:
    """Appends the roots of all trees, in the order of their names, to one last tree."""
    named = add_positions(subroots.select(F.col("tree").alias("name"), "digest"), [F.asc_nulls_first("name")])
    nodes = named.select(F.lit(None).cast("string").alias("tree"), "position", "size", "digest", "name")
    whole = _grow(nodes, height, lambda root: root.select(
        "tree", "position", F.array().cast(_WITNESS).alias("witness"), "digest", F.lit("").alias("subroot"),
        F.col("digest").alias("root")))
    return whole.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "witness",
                        F.col("digest").alias("subroot"), "root")


def row_digest(*fields: Column) -> Column:
    """The digest of a row's fields: each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def add_witnesses(rows: DataFrame, leaf: str, tree: str, order: list[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Adds ``witness``, ``subroot`` and ``root`` to rows that have a digest in column ``leaf``.

    Rows that share the text in column ``tree`` (nulls share one) form a tree of their own,
    in ascending order of ``order``, nulls first; rows that tie are ordered by their digest.
    ``subroot`` is the root of that tree, and ``root`` that of the tree of all subroots,
    which are ordered by name.  Input columns of the three names are replaced.  An empty
    table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("witness", "subroot", "root")]
    packed = rows.select(F.col(f"`{tree}`").cast("string").alias("tree"), F.col(f"`{leaf}`").alias("digest"),
                         F.struct(*[f"`{c}`" for c in kept]).alias("row"))
    places = [F.asc_nulls_first(F.col("row")[c]) for c in order]
    nodes = add_positions(packed, [*places, F.asc("digest")], within="tree")
    found = _grow(nodes.select("tree", "position", "size", "digest", "row"), block_levels,
                  lambda subroots: _join_trees(subroots, block_levels))
    return found.select("row.*", "witness", "subroot", "root")


def beside_path(witness: str | Column) -> Column:
    """All digests of a witness in one text, from the leaf to the root and from left to right."""
    return F.concat_ws("", F.transform(witness, lambda step: F.concat(step["left"], step["right"])))


def fold(leaf: str | Column, witness: str | Column) -> Column:
    """The root that follows from a row's digest and its witness; it differs from the true one if the row was changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(witness, start, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
