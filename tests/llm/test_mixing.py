import random

from pyspark.sql import functions as F

from vidpulse.llm.mixing import mix, targets, weights_in_order


def _filled(sizes, weights, total, epochs):
    """Shares the rest by weight again and again until none is above its limit."""
    held = {}
    while True:
        free = [s for s in sizes if s not in held]
        rest, weight = total - sum(held.values()), sum(weights[s] for s in free)
        above = [s for s in free if rest * weights[s] / weight > epochs * sizes[s]]
        if not above:
            return held | {s: rest * weights[s] / weight for s in free}
        held |= {s: epochs * sizes[s] for s in above}


def test_targets_equal_repeated_sharing(spark):
    rng = random.Random(2)
    sizes = {f"s{i}": rng.choice([0, 3, 10, 200, 5000]) for i in range(25)} | {"big": 40_000}
    weights = {s: rng.choice([0.5, 1.0, 2.0, 3.0]) for s in sizes}
    total = 1.5 * sum(sizes.values())
    rows = [(s, weights[s], sizes[s]) for s in sizes]
    found = {r.source: r.target for r in targets(spark.createDataFrame(rows, "source string, weight double, source_size long"), total, 2.0).collect()}
    expected = _filled(sizes, weights, total, 2.0)
    assert all(abs(found[s] - expected[s]) < 1e-6 * total for s in sizes)


def test_taken_words_meet_targets_and_reruns_agree(spark):
    rng = random.Random(4)
    names = [None, "a", "Z", "é", "b"]
    rows = [(i, "w " * rng.randint(0, 90), rng.choice(names + ["a"] * 4), "x") for i in range(3000)] + [(None, None, None, None), (1, "w", "a", "x"), (1, "w", "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    weights = weights_in_order(docs, (3, 1, 2))
    assert {r.source: r.weight for r in weights.collect()} == {"Z": 3, "a": 1, "b": 2, "é": 3, None: 1}
    found = mix(docs, weights).cache()
    assert found.count() == len(rows) and found.where("repeats not between 0 and 2").count() == 0
    sums = found.groupBy("source").agg(F.sum(F.expr("size * repeats")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("longest"))
    assert all(abs(r.taken - r.target) <= r.longest for r in sums.collect())
    again = mix(docs.repartition(7), weights)
    assert found.exceptAll(again).count() == 0
    assert mix(docs.limit(0), weights).count() == 0
