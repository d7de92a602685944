import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from vidpulse.llm.substrings import _pieces, remove_strings


def _brute(docs, length):
    data = {i: (t or "").encode() for i, t in docs}
    seen = Counter(d[s : s + length] for d in data.values() for s in range(len(d) - length + 1))
    out = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for s in range(len(d) - length + 1):
            if seen[d[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out[i] = (len(d), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("length", [7, 30, 70, 130])
def test_equals_brute_force(spark, length):
    rng = random.Random(length)
    letters = "ab é" if length > 7 else "abcdefghijklmnopqrstuvwxyz é"
    base = ["".join(rng.choices(letters, k=rng.randint(length // 2, 4 * length))) for _ in range(25)]
    docs = []
    for i in range(150):
        text = "".join(rng.choices(base, k=rng.randint(0, 3)))
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(text))
            text = text[:at] + rng.choice(letters) + text[at + rng.randint(0, 2) :]
        docs.append((i, text))
    docs += [(200, "x" * 5 * length), (201, "xy" * 3 * length), (202, None), (203, ""), (204, base[0]), (205, base[0])]
    found = remove_strings(spark.createDataFrame(docs, "doc_id long, text string").repartition(5), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), r.kept_sha256) for r in found} == _brute(docs, length)


def test_odd_rows(spark):
    text = "".join(map(str, range(300)))
    docs = spark.createDataFrame([(1, text, 7), (1, text, 7), (None, "short", 7)], "doc_id long, text string, spans int")
    assert sorted((r.n_removed for r in remove_strings(docs).collect())) == [0, 0, 0]
    both = docs.union(spark.createDataFrame([(None, text, 7)], docs.schema))
    assert sorted((r.n_removed for r in remove_strings(both).collect())) == [0, len(text), len(text), len(text)]
    assert remove_strings(docs.limit(0)).count() == 0


def test_a_common_phrase_in_different_texts_is_spread():
    rng = random.Random(2)
    phrase = "".join(rng.choices("abcdefgh ", k=150))
    texts = ["".join(rng.choices("abcdefgh ", k=500)) + phrase + "".join(rng.choices("abcdefgh ", k=500)) for _ in range(60)]
    anchors = [list(range(len(t) - 15)) for t in texts]
    batch = pa.RecordBatch.from_arrays([pa.array(range(60), pa.int64()), pa.array(texts), pa.array(anchors, pa.list_(pa.int32()))], ["row", "text", "anchors"])
    found = list(_pieces(iter([batch]), 400))
    assert sum(p[3] for p in found) == sum(len(t) - 399 for t in texts)
    assert max(Counter(p[0] for p in found).values()) == 1
