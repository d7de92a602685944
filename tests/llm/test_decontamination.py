import random
import tracemalloc

import numpy as np
import pyarrow as pa

from vidpulse.llm import decontamination as d


def _brute_tiles(item, doc, least):
    """Marks the longest unmarked common run until none is left; returns the marked words."""
    a_used, b_used, total = [False] * len(item), [False] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and not a_used[i + n] and not b_used[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return total
        a_used[i : i + n], b_used[j : j + n] = [True] * n, [True] * n
        total += n


def test_tiles_cover_as_much_as_brute_force():
    rng = random.Random(0)
    for _ in range(60):
        item = rng.choices(range(40), k=25)
        doc = item[12:] + rng.choices(range(40), k=5) + item[:12] if rng.random() < 0.7 else rng.choices(range(4), k=20)
        at = [(i, j) for i in range(len(item) - 2) for j in range(len(doc) - 2) if item[i : i + 3] == doc[j : j + 3]]
        found = d.tiles(*np.array(at).T, 3) if at else []
        assert all(item[a : a + n] == doc[b : b + n] for a, b, n in found)
        assert sum(t[2] for t in found) == _brute_tiles(item, doc, 3)
        grams = [np.array([hash(tuple(text[i : i + 3])) & 0xFFFFFFFFFFFF for i in range(len(text) - 2)], np.uint64) for text in (item, doc)]
        assert d.tiles_by_hash(*grams, 3) == found


def test_a_million_equal_words_take_little_memory(spark):
    rows = [(1, "zero " * 1_000_000), (2, "zero " * 150), (3, "zero one " * 100_000), (4, "zero " * 250), (5, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "zero " * 200), (8, "zero one two " * 60)], "item_id long, text string")
    found = {r.doc_id: [(x.item_id, x.matched_words) for x in r.leaks] for r in d.with_leaks(docs, benchmark).collect()}
    assert found == {1: [(7, 200)], 2: [], 3: [], 4: [(7, 200)], 5: []}

    seeds = d._seeds(pa.table({"item_id": [7], "text": ["zero " * 200]}), 5)
    grams = np.full(999_996, seeds.grams[0])
    tracemalloc.start()
    assert d._repetitive_leaks(seeds, grams, 5, 0.8)[0]["matched_words"] == 200
    assert tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_finds_whole_and_reordered_passages_only(spark, monkeypatch):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    items = [(i, " ".join(word() for _ in range(30))) for i in range(40)] + [(50, None), (51, "too short"), (None, "x")]
    noise = lambda: " ".join(word() for _ in range(50))
    w = {i: t.split() for i, t in items[:40]}
    rows = [(1, noise() + "\n" + items[3][1].upper() + "\n" + noise()), (2, noise()), (3, " ".join(w[5][20:] + [noise()] + w[5][:20])), (4, " ".join(w[6][:15])), (5, items[7][1] + " " + items[8][1]), (6, None), (6, ""), (None, items[9][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = [(1, [3]), (2, []), (3, [5]), (4, []), (5, [7, 8]), (6, []), (6, []), (None, [9])]
    for limit, pairs in ((1 << 20, 1 << 20), (200, 30), (1 << 20, 10)):
        monkeypatch.setattr(d, "BROADCAST_WORDS", limit)
        monkeypatch.setattr(d, "PAIRS", pairs)
        found = [(r.doc_id, sorted(x.item_id for x in r.leaks)) for r in d.with_leaks(docs, benchmark).collect()]
        assert sorted(found, key=str) == expected
    assert d.with_leaks(docs.limit(0), benchmark).count() == 0
    assert d.with_leaks(docs, benchmark.limit(0)).where("size(leaks) > 0").count() == 0
