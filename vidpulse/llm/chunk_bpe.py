"""Byte-level BPE of whole texts, put together from chunks that texts share.

A rolling hash of the bytes that follow decides where a text is cut, so passages
found in several texts are cut alike, wherever they stand.  A worker encodes each
distinct chunk once and remembers its ids.  Ids near a cut may differ from those of
the whole text: they are taken back on both sides up to a place where the tokenizer
always parts words, and the text between is encoded again.  From there on both
chunks agree with the whole text.  A chunk without such a place joins the next one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vidpulse.llm.words import blocks, hash_bytes, rolling, text_bytes

CHUNK_BYTES = 512
"""Bytes from one cut to the next on average; a power of two."""
REMEMBERED_BYTES = 24 << 20
"""Text whose chunks a worker remembers, and the same again of older ones."""

_RUN = 16
_ROWS = 256
_LEAST = CHUNK_BYTES // 8
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""The words that byte-level BPE never joins."""
_FIRST_PART = re.compile(rb".*?[!-~](?=[ \n])", re.DOTALL)
_LAST_PART = re.compile(rb".*[!-~](?=[ \n])", re.DOTALL)
"""Up to the first or last place where a word ends whatever stands around it."""


def cuts(texts: pa.Array) -> list[np.ndarray]:
    """Where each text's chunks begin and the last one ends, in bytes."""
    data, offsets = text_bytes(texts)
    found = np.flatnonzero(rolling(hash_bytes(texts).hashes, _RUN) % np.uint64(CHUNK_BYTES) == 0)
    text = np.searchsorted(offsets, found, "right") - 1
    apart = np.ones(len(found), bool)  # a repetitive text would be cut at every turn
    apart[1:] = (np.diff(found) >= _LEAST) | (np.diff(text) > 0)
    kept = apart & (found + _RUN <= offsets[text + 1]) & (found > offsets[text]) & (data[found] & 0xC0 != 0x80)
    found, text = found[kept], text[kept]
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    return [np.concatenate([[0], found[i:j] - begin, [end - begin]]) for i, j, begin, end in zip(ends, ends[1:], offsets, offsets[1:])]


class Chunk(NamedTuple):
    head: bytes
    ids: np.ndarray | None
    """Ids of what stands between head and tail; null if words can't be parted anywhere."""
    tail: bytes


class ChunkTokenizer:
    """Encodes and decodes as the `tokenizers` library does with the byte-level BPE tokenizer in a file."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # the other bytes follow from 256 on
        hidden = sorted(set(range(256)).difference(shown))
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
        ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token not in special}
        self.bpe = tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.special = [token.encode() for token in special]
        tokens = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
        tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.array([len(token) for token in tokens])
        self.starts, self.bytes = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(tokens), np.uint8)
        self.recent: dict[bytes, Chunk] = {}
        self.older: dict[bytes, Chunk] = {}
        self.held = 0

    def _encode(self, text: bytes) -> np.ndarray:
        return np.array(self.bpe.encode_ordinary(text.decode()), np.int32)

    def _learn(self, text: bytes) -> Chunk:
        first = _FIRST_PART.match(text)
        if not first:
            return Chunk(text, None, b"")
        ids, begin, end = self._encode(text), first.end(), _LAST_PART.match(text).end()
        covered = np.cumsum(self.lengths[ids])
        return Chunk(text[:begin], ids[np.searchsorted(covered, begin, "right") : np.searchsorted(covered, end, "right")], text[end:])

    def _chunk(self, text: bytes) -> Chunk:
        chunk = self.recent.get(text)
        if chunk is None:
            if self.held > REMEMBERED_BYTES:
                self.recent, self.older, self.held = {}, self.recent, 0
            chunk = self.recent[text] = self.older.get(text) or self._learn(text)
            self.held += len(text)
        return chunk

    def encode(self, text: bytes, cuts: np.ndarray) -> np.ndarray:
        """Ids of the whole text, whatever the cuts between its characters."""
        if any(token in text for token in self.special):
            return np.array(self.bpe.encode(text.decode(), allowed_special="all"), np.int32)
        found, unsettled = [], []
        for begin, end in pairwise(cuts.tolist()):
            chunk = self._chunk(text[begin:end])
            unsettled.append(chunk.head)
            if chunk.ids is not None:
                found += [self._encode(b"".join(unsettled)), chunk.ids]
                unsettled = [chunk.tail]
        return np.concatenate([*found, self._encode(b"".join(unsettled))])

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, special ones too; ids that no token has are left out."""
        ids = ids[(ids >= 0) & (ids < len(self.lengths))]
        lengths = self.lengths[ids]
        at = np.repeat(self.starts[ids] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
        return self.bytes[at].tobytes().decode("utf-8", "replace")


@cache
def _tokenizer(path: str) -> ChunkTokenizer:
    return ChunkTokenizer(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids): token ids of every document's whole text, without added special tokens.

    `tokenizer` is the file of a byte-level BPE tokenizer, the same on every worker.
    The text of a special token in a document becomes that token.  Null and empty
    texts have no ids.  Repeated rows are encoded each; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizer(tokenizer)
        for block in blocks(batches):
            data, offsets = text_bytes(block["text"])
            found = [known.encode(data[i:j].tobytes(), at) for i, j, at in zip(offsets, offsets[1:], cuts(block["text"]))]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(found))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds text, what the ids stand for, to a table of doc_id and ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _tokenizer(tokenizer)
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(start, _ROWS)
                texts = [known.decode(np.zeros(0, np.int32) if ids.values is None else ids.values.to_numpy(zero_copy_only=False)) for ids in rows["ids"]]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
