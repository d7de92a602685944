import math
import os
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from vidpulse.llm import language_model as lm


def _score(docs):
    return lm.score_with_training_fold(docs, lm.fold(F.col("doc_id"), 5) == 1)


def _tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_base_scores_are_exact_and_pairs_help(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 64)
    rng = random.Random(1)
    follows = {w: rng.sample(range(300), 4) for w in range(300)}
    rows = [(None, "Never seen"), (900, None), (901, "")]
    for i in range(400):
        w, text = rng.randrange(300), []
        for _ in range(rng.randint(1, 80)):
            text.append(f"W{w}")
            w = rng.choice(follows[w])
        rows.append((i, " ".join(text)))
    found = {r.doc_id: r for r in _score(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows}
    seen = Counter(t for i, text in rows if not held[i] for t in _tokens(text))
    total = sum(seen.values()) + 0.5 * (len(seen) + 1)
    for i, text in rows:
        tokens, r = _tokens(text), found[i]
        base = sum(math.log10((seen[t] + 0.5) / total) for t in tokens)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(tokens), sum(t in seen for t in tokens), sum(seen.values()))
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    out = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in out) > 0.7 * sum(r.base_score for r in out)


def test_filter_returns_levels_and_drops_the_rarest_when_full():
    grams = np.random.default_rng(0).integers(1, 1 << 63, 20_000, dtype=np.uint64)
    counts = np.arange(20_000) % 50 + 1
    level = np.searchsorted(lm.LEVELS, counts, "right")
    for limit in (1 << 20, 160_000):
        bits, lowest = lm._segment(grams, counts, limit)
        assert len(bits) <= limit
        found = lm.Filter(np.frombuffer(bits, np.uint64), np.array([0, len(bits) // 8])).level(grams)
        kept = level >= lowest
        assert (found[kept] >= level[kept]).all() and (found[kept] == level[kept]).mean() > 0.98
        assert (found[~kept] > 0).sum() <= 0.02 * len(grams)
    assert lowest > 1


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(2, "a b", 1), (2, "a b", 1)], "doc_id long, text string, score int")
    assert [r.n_tokens for r in _score(docs).collect()] == [3, 3]
    assert _score(docs.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_filter_size(spark, monkeypatch):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(60))) for i in range(300)], "doc_id long, text string").cache()
    whole = {r.doc_id: r for r in _score(docs).collect()}
    monkeypatch.setattr(lm, "FILTER_BYTES", 16384)
    model, _ = lm.fit(docs)
    assert (model.filter.least > 1).any()
    cut = _score(docs).collect()
    assert len(cut) == 300
    for r in cut:
        assert r.base_score == approx(whole[r.doc_id].base_score) and r.score == approx(whole[r.doc_id].score, rel=0.03)


def _disk_bytes(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return sum(os.path.getsize(os.path.join(at, name)) for folder in folders for at, _, names in os.walk(folder) for name in names if name.startswith("shuffle_"))


def test_rare_words_and_pairs_are_looked_up_with_little_disk(spark, monkeypatch):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(400))) for i in range(1500)], "doc_id long, text string").cache()
    whole = {r.doc_id: r for r in _score(docs).collect()}
    monkeypatch.setattr(lm, "FILTER_BYTES", 32768)
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 640)
    before = _disk_bytes(spark)
    cut = _score(docs).collect()
    written = _disk_bytes(spark) - before
    assert len(cut) == 1500
    for r in cut:
        assert r.n_known == whole[r.doc_id].n_known and r.base_score == approx(whole[r.doc_id].base_score)
        assert r.score == approx(whole[r.doc_id].score, rel=0.03)
    assert 0 < written < 6 * 401 * len(cut)
