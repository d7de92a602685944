import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vidpulse.llm import chunk_bpe
from vidpulse.llm.token_files import default_tokenizer

TEXTS = [
    None, "", " ", "\n", "a", "it's John's  'll I've'", "x<|endoftext|> y", "<|endoftext|", "tab\tx\t\ty     z", "日本語 テキスト\x1c \x85b",
    "a" * 100_000, " " * 50_000, "ab " * 30_000, "é" * 20_000, "don't we'll " * 500, "\n \n" * 4000, "日本語テキスト" * 3000,
]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(default_tokenizer())


def _random_texts(n):
    rng = random.Random(n)
    pieces = ["a", "B", " ", "  ", "\n", "'s", "'", "r", "e", "1", "é", ".", "\t", "word", " of", "日", " ", "'ll", "😀"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(n)]


def test_any_cuts_give_the_ids_of_the_whole_text(plain):
    known, rng = chunk_bpe.ChunkTokenizer(default_tokenizer()), random.Random(3)
    for text in _random_texts(3000):
        places = np.cumsum([0, *(len(c.encode()) for c in text)])
        cuts = np.array(sorted({0, int(places[-1]), *rng.sample(places.tolist(), min(len(places), rng.randint(0, 12)))}))
        ids = known.encode(text.encode(), cuts)
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, (text, cuts)
        assert known.decode(ids) == text


def test_equal_passages_are_cut_alike():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(4000)]
    passage = " ".join(words)
    texts = ["some é " + passage, passage + " more"]
    found = [{text.encode()[i:j] for i, j in zip(at, at[1:])} for text, at in zip(texts, chunk_bpe.cuts(pa.array(texts)))]
    assert len(found[0] & found[1]) >= len(found[0]) - 2 > 20


@pytest.mark.parametrize("remembered", [0, 24 << 20])
def test_equals_the_library_on_whole_tables(spark, monkeypatch, plain, remembered):
    monkeypatch.setattr(chunk_bpe, "REMEMBERED_BYTES", remembered)
    texts = TEXTS + _random_texts(50) + [" ".join(_random_texts(400)[i:]) for i in range(3)] + ["again", "again"]
    docs = spark.createDataFrame([(i if i else None, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    rows = chunk_bpe.decode(chunk_bpe.encode(docs, default_tokenizer()), default_tokenizer()).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, text in rows:
        whole = texts[doc_id or 0] or ""
        assert ids == plain.encode(whole, add_special_tokens=False).ids
        assert text == whole == plain.decode(ids, skip_special_tokens=False)
    assert chunk_bpe.encode(docs.limit(0), default_tokenizer()).count() == 0
