import hashlib
import random

import pytest

from vidpulse.llm import words
from vidpulse.llm.repeats import remove_repeats


def _brute(docs, length):
    """Every window in order of (id, start): one seen before marks its words."""
    seen, out = set(), {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        w = (text or "").encode().split()
        gone = set()
        for s in range(len(w) - length + 1):
            window = tuple(w[s : s + length])
            if window in seen:
                gone.update(range(s, s + length))
            seen.add(window)
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        out[doc] = (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length,anchor", [(20, 8), (5, 5), (6, 1)])
def test_equals_brute_force(spark, monkeypatch, length, anchor):
    rng = random.Random(length)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(4, 60))) for _ in range(12)]
    docs = [(i, " \n".join(rng.choices(passages, k=rng.randint(0, 4)) + rng.choices("xyzwv", k=rng.randint(0, 25)))) for i in range(150)]
    docs += [(200, "a " * 300), (201, "a " * 90), (202, "a b " * 70 + "É\x0bé"), (203, None), (204, "")]
    rng.shuffle(docs)
    found = remove_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), length, anchor).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == _brute(docs, length)


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, 7), (1, text, 7), (None, text, 7), (2, "new " + text, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = sorted(((r.doc_id, r.n_removed, r.text) for r in remove_repeats(docs).collect()), key=str)
    assert found == [(1, 0, text), (1, 0, text), (2, 30, "new"), (None, 30, "")]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_word_hashes_agree_with_words():
    import pyarrow as pa

    texts = ["A b  a b", None, "", "a\nB c", " x\x0b\x0c", "é É A-b", "z" * 3_000_000 + " z"]
    hashes, bounds = words.hash_words(pa.array(texts), lower=True)
    split = [(t or "").encode().lower().split() for t in texts]
    assert list(bounds) == [sum(map(len, split[:i])) for i in range(len(texts) + 1)]
    flat = sum(split, [])
    assert len({(w, h) for w, h in zip(flat, hashes.tolist())}) == len(set(flat)) == len(set(hashes.tolist()))
