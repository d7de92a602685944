"""Mixing sources to target weights.

Sources share a budget of words by weight.  A source cannot give more than its
size times the most epochs; what it leaves is shared by the others, by weight,
until none is above its limit: the level of water that fills vessels of given
widths and heights.  Documents are then repeated whole times, and a seeded part
of them once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vidpulse.llm.storage import cut_lineage

WORDS = r"[^\x20\x09-\x0D]+"
SLICES = 4096
"""Slices of the documents' random order that are summed before one of them is looked at in detail."""


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORDS)), F.lit(0)).cast("long")


def targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Adds `target` to sources (source, weight, source_size).

    The common level rises until all sources below their limit take the rest of
    the budget; each round settles one source at least, and the driver sees two
    sums of it.  A budget beyond all limits leaves every source at its limit.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        held, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        rest = (total - (held or 0.0)) / weight if weight else level
        if rest <= level * (1 + 1e-12):
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level = rest


def mix(docs: DataFrame, weights: DataFrame, budget: float = 1.5, max_epochs: float = 2.0, seed: int = 0) -> DataFrame:
    """Adds size, source_size, target and repeats to every document.

    `weights` has a positive weight for each source, null included (source,
    weight); documents of a source without one are not taken.  The budget is in
    sizes of the whole corpus, a size being a number of words.  `repeats` is how
    often the mix takes the document: the whole epochs of its source, and one
    more for the first documents in a random order that follows from the seed,
    their ids and texts, up to the one that brings the source nearest its
    target.  Null and empty texts have size 0.  Repeated rows are taken one by
    one.  Columns of these names are replaced, all others stay.
    """
    docs = docs.drop("size", "source_size", "target", "repeats")
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.withColumns({"size": word_count(), "_place": place, "_slice": F.pmod(place, F.lit(SLICES)).cast("int")})
    slices = cut_lineage(sized.groupBy("source", "_slice").agg(F.sum("size").alias("words")))
    sources = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    sources = cut_lineage(sources.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    total = slices.agg(F.sum("words")).first()[0] or 0
    sources = targets(sources, budget * total, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("_whole", F.floor(epochs + 1e-9)).withColumn("_extra", F.col("target") - F.col("_whole") * F.col("source_size"))

    same = F.col("source").eqNullSafe(F.col("_source"))
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", "_whole", "_extra")
    order = Window.partitionBy("_source").orderBy("_slice")
    edges = slices.join(sources, same).withColumn("_left", F.col("_extra") - F.sum("words").over(order) + F.col("words"))
    edges = edges.where("0 < _left and _left <= words").select("source", F.col("_slice").alias("_edge"), "_left")
    on_edge = sized.select("source", "size", "_place", "_slice").join(edges.withColumnRenamed("source", "_source"), same & (F.col("_slice") == F.col("_edge")))
    in_order = Window.partitionBy("source", "_edge").orderBy("_place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    taken = on_edge.where("size > 0").withColumn("_taken", F.sum("size").over(in_order) - F.col("size") / 2 <= F.col("_left"))
    last = taken.groupBy("source", "_edge").agg(F.max(F.when(F.col("_taken"), F.col("_place"))).alias("_last")).withColumnRenamed("source", "_name")
    sources = cut_lineage(sources.join(last, F.col("_source").eqNullSafe(F.col("_name")), "left").drop("_name"))

    more = (F.col("_slice") < F.col("_edge")) | ((F.col("_slice") == F.col("_edge")) & (F.col("_place") <= F.col("_last")))
    repeats = F.coalesce(F.col("_whole") + F.coalesce(more, F.lit(False)).cast("int"), F.lit(0)).cast("int")
    return sized.join(sources, same, "left").withColumn("repeats", repeats).select(*docs.columns, "size", "source_size", "target", "repeats")


def weights_in_order(docs: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*map(F.lit, weights))
    return docs.select("source").distinct().select("source", F.element_at(cycle, (place % len(weights) + 1).cast("int")).alias("weight"))
