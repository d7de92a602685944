"""Bigram language model in a log-frequency Bloom filter.

Counts of words and word pairs are taken over the whole training text.  The
filter holds each pair's quantised count in unary: a pair of level q is entered
with 1, 2, ..., q, and a reader probes these entries until one is missing.  The
bits of an entry share one 64-bit word, so a probe reads memory once.

The filter grows with the corpus up to a fixed size, so it can be broadcast to
every worker, as are the exact counts of the most frequent words.  Beyond that the
rarest pairs stay in a filter per part, and the other words in the parts' exact
counts.  A block of documents asks the parts for what it lacks and adds up its
scores when the answers are back, so the model holds every n-gram of a corpus of
any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.exchange import chunks, part_count
from vidpulse.llm.storage import cut_lineage
from vidpulse.llm.words import blocks, hash_words, mix

FILTER_BYTES = 32 << 20
"""Most bytes the filter takes, and so most that is broadcast."""
FREQUENT_WORDS = 1 << 20
"""Words whose exact counts are broadcast; the other words' counts are looked up by a shuffle."""

BLOCK_BYTES = 4 << 20
"""Text whose questions to the parts are asked together."""

END = np.uint64(0x5851F42D4C957F2D)
_BITS_PER_ENTRY, _PROBES = 16, 5
_PAIR_BITS = ~np.uint64(0xFFFFFF)
"""Bits that tell a pair from the others of its part; the rest of its hash only chooses the part."""
_COUNT = np.dtype([("gram", "u8"), ("count", "i8")])
_PAIR = np.dtype([*_COUNT.descr, ("level", "u1"), ("before", "u8")])
"""A pair's count and the level of its first word, or that word where its level is not known yet."""
_DOC = np.dtype([("doc", "i8"), ("no_doc", "?"), ("tokens", "i8"), ("known", "i8"), ("base", "f8"), ("score", "f8")])
_OPEN = np.dtype([("doc", "u4"), ("before", "u4"), ("word", "u4"), ("pair", "u1")])
"""A token to be scored later: its document's place in the block, and levels; words from _ASKED on are questions."""
_ASKED = 1 << 10
_WORDS, _PAIRS, _DOCS, _OPENS, _COUNTS, _REST = range(6)
"""Kinds of rows: questions about words and pairs or their answers, a block's documents and open tokens, what parts hold."""
_ROW = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("kind", pa.int32()), ("records", pa.binary())])
_ROWS = "part int, block long, kind int, records binary"


def _levels() -> np.ndarray:
    """Least count of each level: steps of a quarter, whole numbers below 5."""
    steps = [1]
    while steps[-1] < 1 << 50:
        steps.append(max(steps[-1] + 1, steps[-1] * 5 // 4))
    return np.array(steps, np.float64)


LEVELS = _levels()


class Filter(NamedTuple):
    words: np.ndarray
    begins: np.ndarray
    """First 64-bit word of each part's segment, and the number of words at the end."""
    least: np.ndarray = np.ones(1, np.int64)
    """Lowest level that each segment holds."""

    def level(self, grams: np.ndarray) -> np.ndarray:
        """Level of each n-gram, 0 for one that is not held."""
        found, left = np.zeros(len(grams), np.int64), np.arange(len(grams))
        begin, size, place, mask = self._probes(grams)
        for level in range(1, len(LEVELS) + 1):
            held = self.words[begin + _word(place, level, size)] & mask == mask
            begin, size, place, mask, left = begin[held], size[held], place[held], mask[held], left[held]
            if not len(left):
                break
            found[left] = level
        found[found < self.lowest(grams)] = 0
        return found

    def lowest(self, grams: np.ndarray) -> np.ndarray:
        """Lowest level that is held where each n-gram belongs."""
        return self.least[(grams % np.uint64(len(self.begins) - 1)).astype(np.int64)]

    def missing(self, grams: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Which n-grams, of the levels found here, may still be held by their part."""
        return (level == 0) & (self.lowest(grams) > 1)

    def _probes(self, grams: np.ndarray) -> tuple[np.ndarray, ...]:
        segment = (grams % np.uint64(len(self.begins) - 1)).astype(np.int64)
        return self.begins[segment], np.diff(self.begins).astype(np.uint64)[segment], *_places(grams)


class Model(NamedTuple):
    filter: Filter
    """Pairs; it has a segment for each part."""
    frequent: np.ndarray
    """Exact counts of the most frequent words, sorted by hash."""
    tokens: int
    words: int
    estimated: float
    """Sum of the words' counts as their levels give them."""
    trust: np.ndarray
    """For each level of the first word, the weight of its pairs against single words."""


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where an n-gram's entries begin, as 32 bits, and the bits each of them sets in its word."""
    hashed = mix((grams & _PAIR_BITS) + np.uint64(0x9E3779B97F4A7C15))
    mask = np.zeros(len(grams), np.uint64)
    for probe in range(_PROBES):
        mask |= np.uint64(1) << (hashed >> np.uint64(6 * probe) & np.uint64(63))
    return hashed >> np.uint64(32), mask


def _word(place: np.ndarray, level: int, size: np.ndarray) -> np.ndarray:
    """The word of a segment that holds the entry of a level."""
    moved = place + np.uint64(level * 0x9E3779B1 % (1 << 32)) & np.uint64(0xFFFFFFFF)
    return (moved * size >> np.uint64(32)).astype(np.int64)


def _segment(grams: np.ndarray, counts: np.ndarray, limit: int) -> tuple[bytes, int]:
    """Filter bits for n-grams of one part, and the least count held, the lowest that fits `limit` bytes."""
    level = _level(counts)
    entries = np.bincount(level, minlength=len(LEVELS) + 1) * np.arange(len(LEVELS) + 1)
    fits = np.cumsum(entries[::-1])[::-1] * _BITS_PER_ENTRY <= limit * 8
    lowest = max(1, int(np.argmax(fits)))
    grams, level = grams[level >= lowest], level[level >= lowest]
    words = np.zeros(max(1, int(level.sum()) * _BITS_PER_ENTRY // 64), np.uint64)
    place, mask = _places(grams)
    for step in range(1, int(level.max(initial=0)) + 1):
        place, mask, level = (x[level >= step] for x in (place, mask, level))
        np.bitwise_or.at(words, _word(place, step, np.uint64(len(words))), mask)
    return words.tobytes(), lowest


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's words and its end, the pairs they form with what precedes, and the bounds."""
    hashes, bounds = hash_words(texts, lower=True)
    tokens = np.insert(hashes, bounds[1:], END)
    before = np.append(END, tokens[:-1])
    return tokens, mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens), bounds + np.arange(len(bounds))


def _summed(grams: np.ndarray, counts: np.ndarray | None = None) -> np.ndarray:
    order = np.argsort(grams, kind="stable") if counts is not None else None
    grams = np.sort(grams) if order is None else grams[order]
    begins = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[: len(grams)])
    out = np.empty(len(begins), _COUNT)
    out["gram"] = grams[begins]
    out["count"] = np.diff(np.append(begins, len(grams))) if order is None else np.add.reduceat(counts[order], begins) if len(begins) else 0
    return out


def _pack(records: np.ndarray) -> bytes:
    """Records with the first bytes of all before the second ones, which compresses well if they are sorted."""
    lanes = np.ascontiguousarray(records.view(np.uint8).reshape(len(records), records.itemsize).T)
    return len(records).to_bytes(4, "little") + pa.compress(lanes, "zstd", asbytes=True)


def _unpack(packed: list[bytes], dtype: np.dtype | str) -> list[np.ndarray]:
    dtype, found = np.dtype(dtype), []
    for data in packed:
        size = int.from_bytes(data[:4], "little")
        lanes = np.frombuffer(pa.decompress(data[4:], size * dtype.itemsize, "zstd"), np.uint8)
        found.append(np.ascontiguousarray(lanes.reshape(dtype.itemsize, size).T).reshape(-1).view(dtype))
    return found


def _joined(packed: list[bytes], dtype: np.dtype | str) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *_unpack(packed, dtype)])


def _rows(part: np.ndarray | list[int], block: np.ndarray | list[int], kind: int, records: list[bytes]) -> pa.RecordBatch:
    columns = [pa.array(part, pa.int32()), pa.array(block, pa.int64()), pa.array([kind] * len(records), pa.int32()), pa.array(records, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, schema=_ROW)


def _deal(records: np.ndarray, part: np.ndarray, block: int = 0, kind: int = 0) -> pa.RecordBatch:
    """One row for each part that gets any of the records, which come in order of their parts."""
    begins = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
    packed = [_pack(records[i:j]) for i, j in zip(begins, np.append(begins[1:], len(part)))]
    return _rows(part[begins], [block] * len(begins), kind, packed)


def _part_order(grams: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of n-grams by part, then hash, and their parts in that order."""
    order = np.argsort(grams)
    part = (grams[order] % np.uint64(parts)).astype(np.int32)
    again = np.argsort(part, kind="stable")
    return order[again], part[again]


def _of_kind(group: pa.Table, kind: int) -> pa.Table:
    return group.filter(pc.equal(group["kind"], kind))


def _look_up(counts: np.ndarray, words: np.ndarray, missing: int = 0) -> np.ndarray:
    """Counts of words from a table sorted by hash."""
    if not len(counts):
        return np.full(len(words), missing, np.int64)
    at = np.minimum(np.searchsorted(counts["gram"], words), len(counts) - 1)
    return np.where(counts["gram"][at] == words, counts["count"][at], missing)


def _level(counts: np.ndarray) -> np.ndarray:
    """Level of each count, 0 for none."""
    return np.searchsorted(LEVELS, counts, "right")


def _by_level(levels: np.ndarray, counts: np.ndarray) -> bytes:
    return _pack(np.bincount(levels, counts, len(LEVELS) + 1).astype(np.float64))


def _count_words(docs: DataFrame, parts: int) -> DataFrame:
    """Exact counts of each part's words, its most frequent ones, and totals."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in chunks((_tokens(block["text"])[0] for block in blocks(batches)), 2 << 20):
            words = _summed(tokens)
            order, part = _part_order(words["gram"], parts)
            yield _deal(words[order], part)

    def receive(group: pa.Table) -> pa.Table:
        words = _joined(group["records"].to_pylist(), _COUNT)
        words = _summed(words["gram"], words["count"])
        level, frequent = _level(words["count"]), np.argsort(-words["count"], kind="stable")[: FREQUENT_WORDS // parts]
        columns = {"part": group["part"][:1], "counts": [_pack(words)], "frequent": [_pack(words[np.sort(frequent)])], "seen": [_by_level(level, words["count"])]}
        return pa.table(columns | {"tokens": [int(words["count"].sum())], "words": [len(words)], "estimated": [float(_middle(level).sum())]})

    sent = docs.select("text").mapInArrow(send, _ROWS)
    return cut_lineage(sent.groupBy("part").applyInArrow(receive, "part int, counts binary, frequent binary, seen binary, tokens long, words long, estimated double"))


def _count_pairs(docs: DataFrame, parts: int, frequent: np.ndarray) -> DataFrame:
    """Each part's filters of frequent and rare pairs, and the counts of repeated pairs by their first word."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for block in blocks(batches):
            tokens, pairs, _ = _tokens(block["text"])
            yield np.stack([pairs, np.append(END, tokens[:-1])], 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams in chunks(found(batches), 2 << 20):
            order, part = _part_order(grams[:, 0], parts)
            pairs = grams[order, 0]
            begins = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
            words, word = np.unique(grams[order[begins], 1], return_inverse=True)
            level = _level(_look_up(shared.value, words))
            out = np.empty(len(begins), _PAIR)
            out["gram"], out["count"] = pairs[begins] & _PAIR_BITS, np.diff(np.append(begins, len(pairs)))
            out["level"], out["before"] = level[word], np.where(level > 0, np.uint64(0), words)[word]
            yield _deal(out, part[begins])

    def receive(group: pa.Table) -> pa.Table:
        pairs = _joined(group["records"].to_pylist(), _PAIR)
        pairs = pairs[np.argsort(pairs["gram"])]
        begins = np.flatnonzero(np.append(True, pairs["gram"][1:] != pairs["gram"][:-1]))
        count, pairs = np.add.reduceat(pairs["count"], begins), pairs[begins]
        bits, least = _segment(pairs["gram"], count, FILTER_BYTES // parts)
        rare, again = _level(count) < least, count > 1
        rest = _segment(pairs["gram"][rare], count[rare], 1 << 40)[0] if rare.any() else b""
        late = again & (pairs["level"] == 0)
        columns = {"part": group["part"][:1], "bits": [bits], "least": pa.array([least], pa.int32()), "rest": [rest]}
        return pa.table(columns | {"again": [_by_level(pairs["level"][again], count[again])], "late": [_pack(_summed(pairs["before"][late], count[late]))]})

    sent = docs.select("text").mapInArrow(send, _ROWS)
    return cut_lineage(sent.groupBy("part").applyInArrow(receive, "part int, bits binary, least int, rest binary, again binary, late binary"))


def fit(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of the documents' texts, and what stays in parts (part, block, kind, records).

    These are the exact counts of all words, and the filters of the pairs too
    rare for the one that is broadcast.
    """
    parts = part_count(docs)
    words = _count_words(docs, parts)
    held = words.drop("counts").collect()
    frequent = np.sort(_joined([r.frequent for r in held], _COUNT), order="gram")
    tokens, distinct, estimated = (sum(r[c] for r in held) for c in ("tokens", "words", "estimated"))
    pairs = _count_pairs(docs, parts, frequent)
    filters = {r.part: r for r in pairs.drop("rest", "late").collect()}
    segments = [bytes(filters[p].bits) if p in filters else bytes(8) for p in range(parts)]
    begins = np.cumsum([0, *(len(s) // 8 for s in segments)])
    least = np.array([filters[p].least if p in filters else 1 for p in range(parts)])
    seen, again = (sum(_unpack([r[c] for r in rows], "f8"), np.zeros(len(LEVELS) + 1)) for rows, c in ((held, "seen"), (filters.values(), "again")))
    if len(frequent) < distinct:
        again = again + _again_by_rare_words(words, pairs, parts)
    # Leaving a document's pair out lowers its first word's count by one, so the share found at one level holds for the level below.
    trust = np.minimum(np.append(again / (seen + 1), 0)[1:], 0.99) * (np.arange(len(LEVELS) + 1) > 0)
    kept = words.select("part", F.lit(0).cast("long").alias("block"), F.lit(_COUNTS).alias("kind"), F.col("counts").alias("records"))
    kept = kept.union(pairs.select("part", F.lit(0).cast("long"), F.lit(_REST), "rest"))
    return Model(Filter(np.frombuffer(b"".join(segments), np.uint64), begins, least), frequent, tokens, distinct, estimated, trust), kept


def _again_by_rare_words(words: DataFrame, pairs: DataFrame, parts: int) -> np.ndarray:
    """Counts of repeated pairs by the level of their first word, for words that are not broadcast."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            late = _joined(batch["late"].to_pylist(), _COUNT)
            order, part = _part_order(late["gram"], parts)
            yield _deal(late[order], part)

    def tally(group: pa.Table, counted: pa.Table) -> pa.Table:
        late = _joined(group["records"].to_pylist(), _COUNT)
        level = _level(_look_up(_joined(counted["counts"].to_pylist(), _COUNT), late["gram"]))
        again = np.bincount(level, late["count"], len(LEVELS) + 1)
        return pa.table({"level": pa.array(np.arange(len(again)), pa.int32()), "again": again.astype(float)})

    sent = pairs.select("late").mapInArrow(send, _ROWS).groupBy("part")
    tallied = sent.cogroup(words.select("part", "counts").groupBy("part")).applyInArrow(tally, "level int, again double")
    out = np.zeros(len(LEVELS) + 1)
    for level, again in tallied.groupBy("level").sum("again").collect():
        out[level] = again
    return out


def _middle(level: np.ndarray) -> np.ndarray:
    """Count expected of a level."""
    return np.where(level > 0, (LEVELS[level - 1] + LEVELS[np.minimum(level, len(LEVELS) - 1)] - 1) / 2, 0)


def _log_probability(model: Model, before: np.ndarray, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """log10 of the probability of a token after the one before it, by their levels and their pair's."""
    before, word, pair = (level.astype(np.int64) for level in (before, word, pair))
    alone = ((_middle(np.arange(len(LEVELS) + 1)) + 0.5) / (model.estimated + 0.5 * (model.words + 1)))[word]
    least = np.where(pair > 0, LEVELS[pair - 1], 0)
    most = LEVELS[np.minimum(before, len(LEVELS) - 1)]
    trust = model.trust[before]
    return np.log10(trust * np.minimum(least / most, 1) + (1 - trust) * alone)


def score(docs: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row of the documents.

    A document's tokens are its words in lower case (A-Z) and one end.
    `base_score` is its log10 probability from single words' exact counts, each
    raised by a half; `score` that of the model, where a pair counts as much as
    pairs of that frequency proved reliable.  Null and empty texts have an end
    only.  Repeated rows are scored each, null ids stay, and other columns are
    ignored.
    """
    parts = len(model.filter.least)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rates, least = model._replace(filter=None, frequent=None), model.filter.least
    total = model.tokens + 0.5 * (model.words + 1)
    unheard = -1 if len(model.frequent) < model.words else 0

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores the tokens that the broadcast model knows, and sends questions about the others to the parts."""
        model, task = shared.value, TaskContext.get().partitionId()
        for number, block in enumerate(blocks(batches, limit=BLOCK_BYTES)):
            name, home = (task << 32) + number, (task + number) % parts
            tokens, pairs, bounds = _tokens(block["text"])
            doc = np.repeat(np.arange(block.num_rows), np.diff(bounds))
            words, word = np.unique(np.append(tokens, END), return_inverse=True)
            count = _look_up(model.frequent, words, unheard)
            level, asked = _level(count), np.flatnonzero(count < 0)
            order, part = _part_order(words[asked], parts)
            level[asked[order]] = _ASKED + np.arange(len(asked))
            yield _deal(words[asked[order]], part, name, _WORDS)
            before, word = np.append(word[-1], word[:-2]), word[:-1]
            pair = model.filter.level(pairs)
            sought = model.filter.missing(pairs, pair)
            later = sought | (count[word] < 0) | (count[before] < 0)
            now, known = ~later, count[word] >= 0
            out = np.zeros(block.num_rows, _DOC)
            out["doc"], out["no_doc"] = block["doc_id"].fill_null(0).to_numpy(), block["doc_id"].is_null().to_numpy(zero_copy_only=False)
            out["tokens"], out["known"] = np.diff(bounds), np.bincount(doc[count[word] > 0], minlength=len(out))
            out["base"] = np.bincount(doc[known], np.log10((np.maximum(count, 0) + 0.5) / total)[word[known]], len(out))
            out["score"] = np.bincount(doc[now], _log_probability(model, level[before[now]], level[word[now]], pair[now]), len(out))
            sought, others = np.flatnonzero(sought), np.flatnonzero(later & ~sought)
            order, part = _part_order(pairs[sought], parts)
            sought = sought[order]
            yield _deal(pairs[sought] & _PAIR_BITS, part, name, _PAIRS)
            later = np.append(sought, others)  # the answers about pairs belong to the first of these
            opens = np.empty(len(later), _OPEN)
            opens["doc"], opens["before"], opens["word"], opens["pair"] = doc[later], level[before[later]], level[word[later]], pair[later]
            yield _rows([home], [name], _DOCS, [_pack(out)])
            yield _rows([home], [name], _OPENS, [_pack(opens)])

    def answer(group: pa.Table) -> pa.Table:
        """Replaces questions by words' exact counts and pairs' levels."""
        part = group["part"][0].as_py()
        rest = np.frombuffer(b"".join(_of_kind(group, _REST)["records"].to_pylist()) or bytes(8), np.uint64)
        rest = Filter(rest, np.array([0, len(rest)]))
        counts = _joined(_of_kind(group, _COUNTS)["records"].to_pylist(), _COUNT)
        answers = {_WORDS: lambda words: _look_up(counts, words), _PAIRS: lambda pairs: np.minimum(rest.level(pairs), least[part] - 1).astype(np.uint8)}
        out = [batch for kind in (_DOCS, _OPENS) for batch in _of_kind(group, kind).to_batches()]
        for kind, found in answers.items():
            asked = _of_kind(group, kind)
            questions = _unpack(asked["records"].to_pylist(), "u8")
            if questions:
                ends = np.cumsum([len(q) for q in questions])[:-1]
                out.append(_rows(asked["part"].to_pylist(), asked["block"].to_pylist(), kind, [_pack(a) for a in np.split(found(np.concatenate(questions)), ends)]))
        return pa.Table.from_batches(out, _ROW)

    def add_up(group: pa.Table) -> pa.Table:
        """Scores a block's other tokens with the answers, which come back in the order of the questions."""
        group = group.sort_by("part")
        words, pairs, docs, opens = (_joined(_of_kind(group, kind)["records"].to_pylist(), dtype) for kind, dtype in ((_WORDS, "i8"), (_PAIRS, "u1"), (_DOCS, _DOC), (_OPENS, _OPEN)))
        opens["pair"][: len(pairs)] = pairs
        asked = opens[opens["word"] >= _ASKED]
        count = words[asked["word"] - _ASKED]
        levels = np.concatenate([np.arange(_ASKED), _level(words)])
        docs["known"] += np.bincount(asked["doc"], count > 0, len(docs)).astype(np.int64)
        docs["base"] += np.bincount(asked["doc"], np.log10((count + 0.5) / total), len(docs))
        docs["score"] += np.bincount(opens["doc"], _log_probability(rates, levels[opens["before"]], levels[opens["word"]], opens["pair"]), len(docs))
        return pa.table({"doc_id": pa.array(docs["doc"], mask=docs["no_doc"]), "n_tokens": docs["tokens"], "n_known": docs["known"], "base_score": docs["base"], "score": docs["score"]})

    asked = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(ask, _ROWS)
    answered = asked.union(counts).groupBy("part").applyInArrow(answer, _ROWS)
    return answered.groupBy("block").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold from 0 to folds - 1 by the id's text; null without an id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def score_with_training_fold(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all documents by a model of those not held out, with held_out and train_tokens.

    `held_out` must follow from doc_id; where it is null, the document trains.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    model, counts = fit(docs.where(~held_out))
    return score(docs, model, counts).withColumns({"held_out": held_out, "train_tokens": F.lit(model.tokens).cast("long")})
