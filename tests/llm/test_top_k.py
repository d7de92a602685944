import math
import random

import pytest

from vidpulse.llm import top_k


def _brute(rows, queries, k, scale):
    sound = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in {i: v for i, v in sound if i in queries}.items():
        scores = sorted((-sum(map(lambda x, y: x * y, a, b)), i) for i, b in sound if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("k", [3, 500])
def test_equals_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr(top_k, "QUERIES", 7)
    monkeypatch.setattr(top_k, "_ROWS", 16)
    rng = random.Random(k)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(200)]
    rows += [(i, rows[0][1]) for i in range(200, 260)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (None, [9.0] * 6), (304, []), (305, [1.0]), (306, [0.1] * 9), (307, [-0.5] * 6)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").repartition(4)
    queries = vectors.where("vec_id % 10 = 0 or vec_id > 299")
    import numpy as np

    single = [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    wanted = {i for i, _ in rows if i is not None and (i % 10 == 0 or i > 299)}
    found = sorted(tuple(r) for r in top_k.search(vectors, queries, k, 64).collect())
    assert found == _brute(single, wanted, k, 64)
    assert top_k.search(vectors, queries.limit(0), k).count() == 0
    assert top_k.search(vectors.limit(0), queries, k).count() == 0
