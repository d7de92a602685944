from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vidpulse.llm import merkle


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """Root, and each leaf's siblings, by rising one level at a time."""
    proofs, members = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(len(nodes)):
            for leaf in members[i]:
                proofs[leaf] += nodes[i ^ 1] if i ^ 1 < len(nodes) else ""
        nodes = [_hash(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return (nodes or [None])[0], proofs


def _brute(rows):
    trees = {}
    for tree, key, text in rows:
        trees.setdefault(tree, []).append((key is not None, key or 0, _hash(_field(key), _field(text))))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    found = {t: _tree([leaf for *_, leaf in sorted(trees[t])]) for t in names}
    root, upper = _tree([found[t][0] for t in names])
    return sorted(
        (leaf, found[t][0], root, _hash(proof, above))
        for t, above in zip(names, upper)
        for (*_, leaf), proof in zip(sorted(trees[t]), found[t][1])
    )


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_equals_a_tree_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = [("en" if i % 3 else "dé", i * 7 % 41, "x" * (i % 4) or None) for i in range(41)]
    rows += [(None, 5, "long " * 20_000), ("", None, ""), ("", None, None), ("en", 3, "again"), ("en", 3, "again"), ("zz", 1, "é")]
    docs = spark.createDataFrame([(*r, 1, "b") for r in rows], "tree string, key long, text string, kind int, name string").repartition(3)
    leaves = docs.withColumn("digest", merkle.row_digest(["key", "text"])).drop("text")
    proven = merkle.with_proofs(leaves, ["key"]).withColumn("folded", merkle.folded("digest", "path")).withColumn("proof", merkle.proof_digest("path"))
    found = proven.collect()
    assert sorted((r.digest, r.subroot, r.root, r.proof) for r in found) == _brute(rows)
    assert all(r.folded == r.root and r.kind == 1 for r in found)
    assert merkle.fold("0" * 64, found[0].path) != found[0].root


def test_without_rows_and_with_one(spark):
    leaves = spark.createDataFrame([("a", 1, "d" * 64)], "tree string, key long, digest string")
    only = merkle.with_proofs(leaves, ["key"]).first()
    assert (only.path, only.subroot, only.root) == ("", "d" * 64, "d" * 64)
    assert merkle.with_proofs(leaves.where(F.lit(False)), ["key"]).count() == 0
