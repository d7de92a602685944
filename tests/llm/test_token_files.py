import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vidpulse.llm import simple8b, token_files
from vidpulse.llm.storage import new_folder


def test_simple8b_round_trip():
    rng = np.random.default_rng(0)
    cases = [[], [0], [2**64 - 1], [1, 2**60, 2**60 - 1, 0, 2**63] * 200, [0] * 1000, rng.integers(0, 50_257, 5000)]
    cases += [rng.integers(0, 2 ** int(w), 700, dtype=np.uint64) for w in range(1, 64, 3)]
    for values in cases:
        values = np.array(values, np.uint64)
        words, starts = simple8b.encode(values)
        assert (simple8b.decode(words) == values).all() and len(simple8b.decode(words)) == len(values)
        for block, start in enumerate(starts):
            end = starts[block + 1] if block + 1 < len(starts) else len(words)
            assert (simple8b.decode(words[start:end]) == values[block * simple8b.BLOCK :][: simple8b.BLOCK]).all()
    assert len(simple8b.encode(np.full(256, 1))[0]) == 6


TEXTS = ["", " ", "\n", "a", " a", "a ", "a\n", "a b\nc d", "a  b", "a \n b", "\n\na", "it's John's  'll", "é ñ x  y", "tab\tx\t\ty", "x<|endoftext|> y", "1234 abc,def .\n- x", "\x1c a\x85b", "日本語 テキスト"]


def test_ids_equal_those_of_the_whole_text():
    path = token_files.default_tokenizer()
    plain = Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices(["a", "B", " ", "\n", "'s", "1", "é", ".", "\t", "word", " of"], k=rng.randint(1, 30))) for _ in range(1500)]
    for text, ids in zip(texts, token_files.ByteTokenizer(path).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_few_words_are_remembered_and_ids_stay_the_same(monkeypatch):
    monkeypatch.setattr(token_files, "_RECENT_WORDS", 400)
    path = token_files.default_tokenizer()
    plain, encoder, rng = Tokenizer.from_file(path), token_files.ByteTokenizer(path), random.Random(2)
    letters = "aeinrstLMéßøÿĀʯЯжҁ"
    for _ in range(40):
        words = ["".join(rng.choices(letters, k=rng.randint(1, 9))) + rng.choice(["", "", ",", ".", "!?", "###", "'s", "_1", "²", "<|"]) for _ in range(200)]
        text = "".join(word + rng.choice("    \n") for word in words) + "end"
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert sum(map(len, (encoder.first, encoder.later, *encoder.older))) <= 2 * (400 + 201)


def test_marks_behind_a_known_word_do_not_encode_it_again():
    path = token_files.default_tokenizer()
    encoder, pieces = token_files.ByteTokenizer(path), []
    encoder.encode(["some known wörd"])

    class Model:
        def tokenize(self, piece, model=encoder.model):
            pieces.append(piece)
            return model.tokenize(piece)

    encoder.model, text = Model(), "some known, known. wörd?!"
    assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert sorted(pieces) == [",", ".", "?!"]


@pytest.mark.parametrize("size", [16 << 20, 300])
def test_files_round_trip_in_order(spark, monkeypatch, size):
    monkeypatch.setattr(token_files, "FILE_BYTES", size)
    rows = [(i * 7 % 101 - 5, TEXTS[i % len(TEXTS)] * (i % 5), 1) for i in range(101)] + [(None, None, 1), (3, "again", 1), (3, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    path = new_folder(spark, "tokens")
    write = lambda docs, path: token_files.write_token_files(docs.repartition(3), path, 2)
    write(docs, path)
    found = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(token_files.default_tokenizer())
    expected = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    start = 0
    assert len(found) == len(rows)
    for r, (doc_id, text) in zip(found, expected):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc_id, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    empty = new_folder(spark, "tokens")
    write(docs.limit(0), empty)
    assert os.path.isdir(empty.removeprefix("file:")) and token_files.read_token_files(spark, empty).count() == 0


def test_part_of_a_file():
    ids = np.random.default_rng(2).integers(0, 50_000, 2000)
    file = token_files.unpack(token_files.pack(0, 0, [4, None], np.array([900, 1100]), ids))
    assert file.doc_ids == [4, None]
    for first, last in ((0, 0), (0, 1), (255, 257), (900, 2000), (512, 768)):
        assert (file.ids(first, last) == ids[first:last]).all()
