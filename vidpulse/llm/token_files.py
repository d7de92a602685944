"""Token ids of documents in Simple-8b files.

A file holds documents in ascending order of doc_id, about FILE_BYTES of text:

    header   "TOK8", then 32-bit part and file number, 64-bit documents, ids, blocks and words
    ids      doc_id of each document as 64 bits, and a byte each that is 1 for a null id
    counts   number of token ids of each document, 64 bits
    blocks   index of each block's first word, 64 bits
    words    the ids of all documents, Simple-8b
    end      a line feed

Numbers are little-endian.  The order of files is that of their part and file
numbers.  Spark's own text sink writes the files, one value each with the line
feed behind it, so they reach any store that Spark does and a failed task leaves
nothing.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from vidpulse.llm import simple8b
from vidpulse.llm.words import blocks

FILE_BYTES = 8 << 20
_HEADER = "<4sIIQQQQ"
_RECENT_WORDS = 150_000
"""Words remembered before older ones are dropped; as many older ones are kept."""
_BATCH = 500
_TEXTS = 64
"""Texts whose words are held at once."""
_JOINED = re.compile(r"\s\s|<\|")
"""White space in a row, or what could begin a special token, which must be encoded in one piece."""
_MARKS = "!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"
"""What byte-level tokenizers split from the letters before it, and from nothing else."""
_UNPRINTED = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or b > 173)]
_BYTES = {b: 256 + n for n, b in enumerate(_UNPRINTED)}
_LETTERS = {c: c.encode().decode("latin-1").translate(_BYTES) for c in map(chr, range(0x482)) if c.isalpha()}
"""Latin, Greek and Cyrillic letters as byte-level vocabularies write them."""
_LAST_LETTER = max(_LETTERS)


class TokenFile(NamedTuple):
    part: int
    number: int
    doc_ids: list[int | None]
    counts: np.ndarray
    starts: np.ndarray
    """Index of each block's first word."""
    words: np.ndarray

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """Token ids from position `first` up to `last`; only their blocks are decoded."""
        last = int(self.counts.sum()) if last is None else last
        if first >= last:
            return np.zeros(0, np.uint64)
        block, end = first // simple8b.BLOCK, -(-last // simple8b.BLOCK)
        stop = self.starts[end] if end < len(self.starts) else len(self.words)
        found = simple8b.decode(self.words[self.starts[block] : stop])
        return found[first - block * simple8b.BLOCK : last - block * simple8b.BLOCK]


def pack(part: int, number: int, doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray) -> bytes:
    words, starts = simple8b.encode(ids)
    header = struct.pack(_HEADER, b"TOK8", part, number, len(doc_ids), len(ids), len(starts), len(words))
    known = np.array([i or 0 for i in doc_ids], "<i8").tobytes() + bytes(i is None for i in doc_ids)
    return b"".join([header, known, counts.astype("<u8").tobytes(), starts.astype("<u8").tobytes(), words.astype("<u8").tobytes(), b"\n"])


def unpack(data: bytes) -> TokenFile:
    magic, part, number, docs, _, block_count, word_count = struct.unpack_from(_HEADER, data)
    if magic != b"TOK8":
        raise ValueError("not a token file")
    at = struct.calcsize(_HEADER) + 9 * docs
    known = np.frombuffer(data, "<i8", docs, struct.calcsize(_HEADER)).tolist()
    doc_ids = [None if null else i for i, null in zip(known, data[at - docs : at])]
    counts = np.frombuffer(data, "<u8", docs, at).astype(np.int64)
    starts = np.frombuffer(data, "<u8", block_count, at + 8 * docs).astype(np.int64)
    return TokenFile(part, number, doc_ids, counts, starts, np.frombuffer(data, "<u8", word_count, at + 8 * (docs + block_count)))


class ByteTokenizer:
    """Token ids of texts by a byte-level BPE tokenizer, remembering the pieces it has met.

    Such a tokenizer never joins what stands before a space and a visible
    character, or around a lone line feed, with what follows, so texts are
    encoded piece by piece there.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.first: dict[str, bytes | None] = {}
        self.later: dict[str, bytes | None] = {}
        """Ids by word; null for one that touches more white space, whose text is encoded whole."""
        self.older: tuple[dict[str, bytes | None], dict[str, bytes | None]] = {}, {}
        """The words remembered before those, at a line's begin and later."""
        self.model, split = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self.splits_plainly = self.tokenizer.normalizer is None and isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
        self.marks = lru_cache(4096)(self._piece)
        self.line_feed = self.encode_plainly("\n")
        self.line_feed_id = int(np.frombuffer(self.line_feed, "<u4")[0])
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.packed = [struct.pack("<I", i) for i in range(len(self.after_space))]
        self.after_space[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True

    def encode_plainly(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece that the tokenizer does not split, written as in its vocabulary."""
        packed = self.packed
        return b"".join([packed[token.id] for token in self.model.tokenize(piece)])

    def _plain_word(self, word: str, space: str, known: dict[str, bytes | None]) -> bytes | None:
        """Ids of letters and the marks behind them; null for any other word."""
        if word.isalpha():
            letters, ids = word, None
        else:
            letters = word.rstrip(_MARKS)
            if not letters.isalpha():
                return None
            ids = known.get(letters)
        if letters.isascii():
            ids = ids or self._piece(space + letters)
        elif max(letters) > _LAST_LETTER:
            return None
        else:
            ids = ids or self._piece(space + "".join([_LETTERS[c] for c in letters]))
        return ids if letters is word else ids + self.marks(word[len(letters) :])

    def _learn(self, known: dict[str, bytes | None], older: dict[str, bytes | None], words: Iterable[str], before: str) -> None:
        """Plain words are encoded by the tokenizer's model alone, which takes half the time.

        Many of the others are encoded as one text: the tokens behind `before` tell where each begins.
        """
        words = set(words).difference(known)
        space = "\u0120" if before == " " else ""
        for word in words:
            if word in older:
                known[word] = older[word]
            elif self.splits_plainly and (ids := self._plain_word(word, space, known)):
                known[word] = ids
            elif _JOINED.search(f" {word} "):
                known[word] = None
        new = [word for word in words if word not in known]
        for start in range(0, len(new), _BATCH):
            batch = new[start : start + _BATCH]
            ids = np.frombuffer(self.encode_plainly(before + before.join(batch)), "<u4")
            begins = np.flatnonzero(self.after_space[ids] if before == " " else ids == self.line_feed_id)
            ends, packed = 4 * np.append(begins[1:], len(ids)), ids.tobytes()
            begins = 4 * begins if before == " " else 4 * begins + 4  # a line feed is a token of its own
            if len(begins) == len(batch):
                known.update((word, packed[i:j]) for word, i, j in zip(batch, begins.tolist(), ends.tolist()))
            else:
                known.update((word, self.encode_plainly((before + word).lstrip("\n"))) for word in batch)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        return [ids for start in range(0, len(texts), _TEXTS) for ids in self._encode_some(texts[start : start + _TEXTS])]

    def _encode_some(self, texts: list[str]) -> list[bytes]:
        if len(self.first) + len(self.later) > _RECENT_WORDS:
            self.older = self.first, self.later
            self.first, self.later = {}, {}
        split = [[line.split(" ") for line in text.split("\n")] for text in texts]
        lines = [line for lines in split for line in lines]
        self._learn(self.first, self.older[0], [line[0] for line in lines], "\n")
        self._learn(self.later, self.older[1], chain.from_iterable([line[1:] for line in lines]), " ")
        return [self._put_together(text, lines) for text, lines in zip(texts, split)]

    def _put_together(self, text: str, lines: list[list[str]]) -> bytes:
        first, later = self.first, self.later.__getitem__
        try:
            return self.line_feed.join([first[line[0]] + b"".join(map(later, line[1:])) for line in lines])
        except TypeError:  # a word without ids of its own
            return self.encode_plainly(text)


@cache
def _tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encodes the documents' whole texts and writes them to a new folder in order of doc_id.

    Every document's ids are followed by `end_id`; null and empty texts have it
    alone.  Null ids come first, and rows of one id in order of their texts.
    Other columns are not stored.  `tokenizer` is the file of a byte-level BPE
    tokenizer, the same on every worker.
    """
    tokenizer = tokenizer or default_tokenizer()
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _tokenizer(tokenizer), TaskContext.get().partitionId()
        for number, block in enumerate(blocks(batches, limit=FILE_BYTES)):
            found = [ids + end for ids in encoder.encode(block["text"].fill_null("").to_pylist())]
            counts = np.array([len(ids) // 4 for ids in found])
            packed = pack(part, number, block["doc_id"].to_pylist(), counts, np.frombuffer(b"".join(found), "<u4"))
            yield pa.RecordBatch.from_arrays([pa.array([packed[:-1]], pa.binary())], ["file"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ordered.mapInArrow(write, "file binary").select(F.col("file").cast("string"))
    files.write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every document in the files.

    `start` counts the ids of all documents before it, and `ids_crc32` is the
    checksum of its ids as little-endian 32-bit numbers.  Without `with_ids` the
    ids themselves are null.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                file = unpack(data.as_buffer())
                ids = file.ids().astype("<u4")
                offsets = np.append(0, np.cumsum(file.counts))
                sums = [zlib.crc32(ids[i:j]) for i, j in zip(offsets[:-1], offsets[1:])]
                n = len(sums)
                tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32))) if with_ids else pa.nulls(n, pa.list_(pa.int32()))
                columns = [pa.array([file.part] * n, pa.int32()), pa.array([file.number] * n, pa.int32()), pa.array(file.doc_ids, pa.int64()), pa.array(offsets[:-1]), pa.array(file.counts), pa.array(sums, pa.int64()), tokens]
                yield pa.RecordBatch.from_arrays(columns, ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    def size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [struct.unpack_from(_HEADER, data.as_buffer()) for data in batch["content"]]
            yield pa.RecordBatch.from_arrays([pa.array([h[1] for h in heads], pa.int32()), pa.array([h[2] for h in heads], pa.int32()), pa.array([h[4] for h in heads], pa.int64())], ["part", "number", "size"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    docs = files.mapInArrow(read, "part int, number int, doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")
    sizes = files.mapInArrow(size, "part int, number int, size long")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    sizes = sizes.withColumn("within", F.sum("size").over(Window.partitionBy("part").orderBy("number")) - F.col("size"))
    begins = sizes.join(parts, "part").select("part", "number", (F.col("before") + F.col("within")).alias("begin"))
    found = docs.join(begins, ["part", "number"])
    return found.select("doc_id", (F.col("begin") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "ids")
