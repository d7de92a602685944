"""Merkle manifest of a dataset, with a proof for every row, by time-forward processing.

Rows are the leaves of one tree per group, and the groups' subroots are the leaves
of a tree above them.  Every two neighbouring nodes become one, whose digest is the
SHA-256 of theirs; a node without a neighbour is hashed alone.

Digests travel to their parents through a queue ordered by node label, level first,
so a node is met once all its children have reported.  Spark's sorted shuffle is the
queue's external part: a task holds the queue of one block of 2 ** BLOCK_LEVELS
neighbours, and the digest of a block is dealt to the block above it.  The same
labels in reverse order then carry the rest of the proof from the root down to the
leaves.  No task holds more than a block, however many rows a group has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from vidpulse.llm.storage import cut_lineage

BLOCK_LEVELS = 12

_NODE = "tree string, place long, width long, digest string"
_PROOF = ("path", "subroot", "root")


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the values: `-` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def _joined(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class Block(NamedTuple):
    """Nodes above neighbouring ones, by (level, place), in the order of their labels."""

    nodes: dict[tuple[int, int], str]
    height: int

    @classmethod
    def over(cls, digests: Sequence[str], height: int) -> Block:
        nodes = {(0, place): digest for place, digest in enumerate(digests)}
        queue = [(1, place // 2, place, digest) for place, digest in enumerate(digests)] if height else []
        heapify(queue)
        while queue:
            level, node = queue[0][:2]
            children = []
            while queue and queue[0][:2] == (level, node):
                children.append(heappop(queue)[3])
            nodes[level, node] = _joined(children)
            if level < height:
                heappush(queue, (level + 1, node // 2, node, nodes[level, node]))
        return cls(nodes, height)

    def top(self) -> str:
        return self.nodes[self.height, 0]

    def paths(self, above: str) -> list[str]:
        """For each leaf the steps to the root, where `above` has those from the block's top.

        A step is the digests hashed together, with `*` in place of the node's own.
        """
        paths = {(self.height, 0): above}
        for level, node in reversed(self.nodes):
            if level:
                children = [2 * node + i for i in (0, 1) if (level - 1, 2 * node + i) in self.nodes]
                for child in children:
                    step = "".join("*" if other == child else self.nodes[level - 1, other] for other in children)
                    paths[level - 1, child] = f"{step} {paths[level, node]}"
        return [paths[label] for label in self.nodes if not label[0]]


def fold(leaf: str, path: str) -> str:
    """Root that the leaf and its proof lead to."""
    for step in path.split():
        leaf = _joined([step.replace("*", leaf)])
    return leaf


def _placed(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each leaf's place in its tree and the tree's width, without a task for a whole tree."""
    dealt = cut_lineage(leaves.repartitionByRange("tree", *order)).withColumn("part", F.spark_partition_id())
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    parts = parts.select(F.col("tree").alias("in_tree"), F.col("part").alias("in_part"), (F.sum("held").over(tree.orderBy("part")) - F.col("held")).alias("before"), F.sum("held").over(tree).alias("width"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    found = dealt.withColumn("within", within).join(parts, F.col("tree").eqNullSafe(F.col("in_tree")) & (F.col("part") == F.col("in_part")))
    return found.withColumn("place", F.col("before") + F.col("within")).drop("in_tree", "in_part", "part", "before", "within")


def _block_sizes() -> tuple[int, Callable[[int], int]]:
    """Levels of a full block, and those that a block rises in a tree of so many nodes."""
    full = BLOCK_LEVELS
    return full, lambda width: min(full, (width - 1).bit_length())


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """The placed leaves and the tops of their blocks, level by level up to one node a tree."""
    full, height = _block_sizes()

    def rise(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        first = group.slice(0, 1).to_pylist()[0]
        top = Block.over(group["digest"].to_pylist(), height(first["width"])).top()
        above = {"place": first["place"] >> full, "width": -(-first["width"] >> full), "digest": top}
        return pa.Table.from_pylist([first | above], group.schema)

    levels, width = [leaves], leaves.agg(F.max("width")).first()[0] or 1
    while len(levels) == 1 or width > 1:
        nodes = levels[-1].select("tree", "place", "width", "digest")
        levels.append(cut_lineage(nodes.groupBy("tree", F.shiftright("place", full)).applyInArrow(rise, _NODE)))
        width = -(-width >> full)
    return levels


def _deliver(levels: list[DataFrame], told: DataFrame) -> DataFrame:
    """The leaves with the proofs that start from what each tree's top is told."""
    full, height = _block_sizes()

    def fall(group: pa.Table, above: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        message = above.to_pylist()[0]
        paths = Block.over(group["digest"].to_pylist(), height(group["width"][0].as_py())).paths(message["path"])
        for name in _PROOF:
            group = group.append_column(name, pa.array(paths if name == "path" else [message[name]] * len(paths), pa.string()))
        return group

    for nodes in reversed(levels[:-1]):
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema), *(f"{name} string" for name in _PROOF)])
        above = told.select("tree", "place", *_PROOF).groupBy("tree", "place")
        told = nodes.groupBy("tree", F.shiftright("place", full)).cogroup(above).applyInArrow(fall, schema)
    return told


def with_proofs(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds path, subroot and root to leaves with columns tree and digest.

    A tree's leaves stand in the order of the columns named, then of their digests,
    so equal rows are leaves of their own and change places freely.  Trees are
    ordered by name, a null one first.  `path` is the proof: `fold` leads from
    digest and path to the root.  Other
    columns stay; they must not be called place, width, path, subroot or root.
    No leaves give no rows.
    """
    levels = _grow(_placed(leaves, [*order, "digest"]))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper = _grow(_placed(subroots, ["name"]))
    root = upper[-1].select("tree", "place", F.lit("").alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    told = _deliver(upper, root).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"), "root")
    return _deliver(levels, cut_lineage(told)).drop("place", "width")


@F.pandas_udf(StringType())
def folded(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Root that digests and paths lead to."""
    for digests, paths in parts:
        yield pd.Series([fold(digest, path) for digest, path in zip(digests, paths)], dtype=object)


def proof_digest(path: str) -> Column:
    """SHA-256 of the digests in a proof, from the leaf up."""
    return F.sha2(F.translate(path, "* ", "").cast("binary"), 256)
