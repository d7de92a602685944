"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids, (node, root) with the least id its component reaches.

    Two steps alternate until nothing changes: every node hands its larger
    neighbours to the least node it knows, then its smaller ones.  The links
    stay distributed, and their number never grows beyond one per node and
    link.  Links with a null end and links of a node to itself are left out; a
    node without links has no row.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = _state(links)
    while True:
        both = links.union(links.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("root"))
        links = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        moved = links.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = cut_lineage(least.withColumnRenamed("least", "root").union(moved).distinct())
        before, state = state, _state(links)
        if state == before:
            return links


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links, alike only if they are the same."""
    digest = F.xxhash64("node", "root")
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))"), F.sum(digest % 1_000_003)).first())
