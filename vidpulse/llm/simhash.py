"""Near-duplicate documents by SimHash fingerprints.

Each document gets a 64-bit fingerprint: a bit is set if it is set in over half
the hashes of the document's word shingles.  Fingerprints that differ in few
bits are linked through an inverted index over their byte positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from vidpulse.llm.components import connected_components
from vidpulse.llm.storage import cut_lineage

SEED = 42
LIST_LIMIT = 4096
"""Fingerprints compared within one task; longer posting lists are cut into blocks of this size."""

_HALVES = (range(4), range(4, 8))
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a text, as a signed 64-bit number; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    at = hashes.astype(">u8").view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    seen = np.bincount(at.ravel(), minlength=2048).reshape(8, 256)
    votes = (seen @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(votes * 2 > len(hashes)).view(">i8")[0])


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.lit("/"), "text")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, row, bits): fingerprints as longs, and a hash that tells the rows of one id apart."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], pa.array(bits, pa.int64())], ["doc_id", "row", "bits"])

    return docs.select(F.col("doc_id").cast("long"), _row_key().alias("row"), "text").mapInArrow(sign, "doc_id long, row long, bits long")


def index_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions, one of which any two linked fingerprints share.

    `max_bits` differing bits leave 8 - max_bits bytes equal at least, and half
    of these, rounded up, lie in the first or in the last four positions.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be from 0 to 7: more differing bits guarantee no equal byte")
    size = (9 - max_bits) // 2
    return [chosen for half in _HALVES for chosen in combinations(half, min(size, 4))]


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most `max_bits` bits apart.

    Takes distinct fingerprints in a column `bits`.  Postings are kept per set
    of byte positions, so a list holds only fingerprints that agree in all of
    them.  In each list the equal bytes of a pair are tallied; pairs with the
    guaranteed 8 - max_bits are verified bit by bit.  A list yields a spanning
    set of its links, not every pair.  Lists over LIST_LIMIT are cut into blocks
    and every two blocks are compared in a task of their own.
    """
    keys = []
    for number, positions in enumerate(index_positions(max_bits)):
        mask = sum(0xFF << (56 - 8 * p) for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("bits").bitwiseAND(F.lit(signed))))
    postings = prints.select("bits", F.explode(F.array(*keys)).alias("list"))
    long_lists = postings.groupBy("list").count().where(F.col("count") > LIST_LIMIT)
    n = F.coalesce(F.ceil(F.col("count") / LIST_LIMIT), F.lit(1)).cast("int")
    placed = (
        postings.join(long_lists, "list", "left")
        .withColumn("n", n)
        .withColumn("block", F.pmod(F.xxhash64("bits"), F.col("n")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select("bits", F.xxhash64("list", F.least("block", "other"), F.greatest("block", "other")).alias("list"))
    )
    parts = F.lit(4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        order = np.lexsort((group["bits"], group["list"]))
        lists, bits = group["list"].to_numpy()[order], group["bits"].to_numpy()[order]
        cuts = np.flatnonzero(np.diff(lists)) + 1
        begins, ends = np.append(0, cuts), np.append(cuts, len(lists))
        shared = ends - begins > 1
        links = [_spanning_links(bits[i:j].view(np.uint64), max_bits) for i, j in zip(begins[shared], ends[shared])]
        return pd.DataFrame(np.concatenate(links or [np.zeros((0, 2), np.int64)]), columns=["a", "b"])

    return placed.groupBy(F.pmod("list", parts).alias("part")).applyInPandas(link, "a long, b long").distinct()


def _spanning_links(bits: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect what lies within `max_bits`; each member is reached once."""
    found, reached, rest = [], [], bits
    while len(rest):
        if reached:
            here = reached.pop()
        else:
            here, rest = rest[0], rest[1:]
        differing = rest ^ here
        matches = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        near = matches >= 8 - max_bits
        near[near] = np.bitwise_count(differing[near]) <= max_bits
        if near.any():
            found.append(np.stack([np.full(near.sum(), here), rest[near]], 1))
            reached.extend(rest[near])
            rest = rest[~near]
    return np.concatenate(found or [np.zeros((0, 2), np.uint64)]).view(np.int64)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, row, bits, component_id) for every row: component_id is the least doc_id reachable.

    Documents with equal fingerprints are linked, so copies cost one entry in
    the index however many there are.  Null and empty texts have fingerprint
    zero and are linked like any other.  A null doc_id keeps its row and takes
    part; its component is named by the other ids, or null if there are none.
    Repeated rows are kept.  Other columns are ignored.
    """
    signed = cut_lineage(with_fingerprints(docs, shingle_words))
    classes = signed.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = connected_components(link_fingerprints(classes.select("bits"), max_bits)).withColumnRenamed("node", "bits")
    classes = classes.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    names = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return signed.join(classes.join(names, "root").select("bits", "component_id"), "bits").select("doc_id", "row", "bits", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate component, the one with the least doc_id.

    Of different or equal rows with this id one stays, the same in every run.
    Documents without an id stay only where all of their component have none,
    and then one of them does.  All columns stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    by_id = found.where("component_id is not null").groupBy("component_id").agg(first)
    without = found.where("component_id is null").groupBy("bits").agg(first)
    kept = by_id.select("first.row").union(without.select("first.row")).withColumnRenamed("row", "_row")
    return docs.withColumn("_row", _row_key()).join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)
