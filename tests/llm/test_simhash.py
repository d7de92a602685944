import random

from xxhash import xxh64_intdigest

from vidpulse.llm.components import connected_components
from vidpulse.llm.simhash import fingerprint, index_positions, link_fingerprints, near_duplicates


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def _votes(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_each_bit():
    for text in ("", " \t", "One", "one two", "a b c d a b c", "É x\x0by z", "w " * 5000):
        assert fingerprint(text) % 2**64 == _votes(text)
    assert fingerprint(None) == 0


def test_every_allowed_difference_leaves_a_shared_posting():
    for bits in range(8):
        chosen = index_positions(bits)
        for missing in range(256):
            if missing.bit_count() == bits:
                assert any(all(not missing >> p & 1 for p in positions) for positions in chosen)


def test_links_connect_what_brute_force_connects(spark, monkeypatch):
    monkeypatch.setattr("vidpulse.llm.simhash.LIST_LIMIT", 16)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for center in list(prints)[:4]:
        for _ in range(60):
            prints.add(center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    pairs = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3]
    found = [tuple(r) for r in link_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 3 for a, b in found)
    assert _roots(signed, found) == _roots(signed, pairs)


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (-3, 200), (200, -3), (None, 5)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = _roots({n for link in links for n in link if n is not None}, [x for x in links if None not in x])
    assert {r.node: r.root for r in rows} == {n: r for n, r in expected.items() if n != r}


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text.upper(), "x"), (3, text, None), (9, None, "x"), (8, "", "x"), (None, "unlike any other", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert found == [(3, 3), (3, 3), (5, 3), (8, 8), (9, 8), (None, None)]
    assert near_duplicates(docs.limit(0)).count() == 0
