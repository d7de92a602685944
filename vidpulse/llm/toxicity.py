"""Toxicity scores from class-conditional Kneser-Ney models of words and their spelling.

Two character models, of toxic and of ordinary documents' words, have counts of
their own at the longest context and share all shorter ones, so an expression
that neither has seen is explained alike by both and says nothing.  The longest
level is the whole word, which tells toxic words of common syllables; it backs off to
the spelling, the more the more rarely the word was seen.  A document is
judged by the words that the toxic model explains better, in proportion to its
length.  Spelling lets related forms of a rare insult support each other.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.storage import cut_lineage

TRAINING_ROWS = 20_000
"""Most labelled documents the models are fitted on, chosen by a hash of their id."""

_ORDER = 4
_DISCOUNT = 0.75
_CLEAR = (0.5, 2.0)
"""Log-likelihood ratios above which a word counts as evidence."""
_TEXT_BLOCK = 256


class Model(NamedTuple):
    grams: dict[str, float]
    """log(toxic / ordinary) of a character after its context."""
    contexts: dict[str, float]
    """The same for any character not seen after a context."""
    words: dict[str, float]
    """log(toxic / ordinary) of whole words seen in training."""
    weights: np.ndarray
    """Logistic weights of a document's features, the constant last."""


def _grams(word: str) -> Iterator[str]:
    marked = f"\x02{word}\x03"
    return (marked[max(0, i + 1 - _ORDER) : i + 1] for i in range(1, len(marked)))


def _words(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()]


def log_ratios(counts: tuple[dict[str, int], dict[str, int]]) -> tuple[dict[str, float], dict[str, float]]:
    """Log-likelihood ratios of n-grams counted in ordinary and toxic text, and of their contexts.

    Shorter contexts use Kneser-Ney's continuation counts over both classes.
    """
    seen = set(counts[0]) | set(counts[1])
    shorter: list[Counter] = [Counter()]
    longer = seen
    for size in range(_ORDER - 1, 0, -1):
        shorter.insert(1, Counter(g[1:] for g in longer if len(g) == size + 1))
        longer = set(shorter[1]) | {g for g in seen if len(g) == size}
    follow: defaultdict[str, list[int]] = defaultdict(lambda: [0, 0])
    for level in shorter:
        for gram, n in level.items():
            follow[gram[:-1]][0] += n
            follow[gram[:-1]][1] += 1
    letters = len(shorter[1]) + 1

    def shared(gram: str) -> float:
        if not gram:
            return 1 / letters
        total, kinds = follow.get(gram[:-1], (0, 0))
        below = shared(gram[1:])
        return (max(shorter[len(gram)][gram] - _DISCOUNT, 0) + _DISCOUNT * kinds * below) / total if total else below

    totals: tuple[Counter, Counter] = (Counter(), Counter())
    kinds: tuple[Counter, Counter] = (Counter(), Counter())
    for label in (0, 1):
        for gram, n in counts[label].items():
            totals[label][gram[:-1]] += n
            kinds[label][gram[:-1]] += 1

    def left(label: int, context: str) -> float:
        return _DISCOUNT * kinds[label][context] / totals[label][context] if context in totals[label] else 1.0

    def own(label: int, gram: str) -> float:
        total = totals[label][gram[:-1]]
        return max(counts[label].get(gram, 0) - _DISCOUNT, 0) / total if total else 0.0

    contexts = {c: math.log(left(1, c) / left(0, c)) for c in {g[:-1] for g in seen}}
    grams = {}
    for gram in seen:
        below = shared(gram[1:])
        toxic, ordinary = (own(label, gram) + left(label, gram[:-1]) * below for label in (1, 0))
        grams[gram] = math.log(toxic / ordinary)
    return grams, contexts


def spelling_ratio(word: str, grams: dict[str, float], contexts: dict[str, float]) -> float:
    return sum(grams[g] if g in grams else contexts.get(g[:-1], 0.0) for g in _grams(word))


def word_ratios(counts: tuple[dict[str, int], dict[str, int]], grams: dict[str, float], contexts: dict[str, float]) -> dict[str, float]:
    """Log-likelihood ratios of whole words counted in ordinary and toxic text.

    The discount taken from a word's counts is dealt to the classes as its spelling suggests.
    """
    totals = [sum(c.values()) for c in counts]
    if not all(totals):
        return {}
    odds, ratios = totals[1] / totals[0], {}
    for word in set(counts[0]) | set(counts[1]):
        ordinary, toxic = (c.get(word, 0) for c in counts)
        freed = _DISCOUNT * ((ordinary > 0) + (toxic > 0))
        share = 1 / (1 + math.exp(-max(-30.0, min(30.0, spelling_ratio(word, grams, contexts) + math.log(odds)))))
        ratios[word] = math.log((max(toxic - _DISCOUNT, 0) + freed * share) / (max(ordinary - _DISCOUNT, 0) + freed * (1 - share)) / odds)
    return ratios


class _Scorer:
    """Features of documents; remembers the words it has met, up to a bound."""

    def __init__(self, grams: dict[str, float], contexts: dict[str, float], words: dict[str, float]) -> None:
        self.grams, self.contexts, self.words, self.known = grams, contexts, words, {}

    def ratio(self, word: str) -> float:
        found = self.words.get(word)
        return spelling_ratio(word, self.grams, self.contexts) if found is None else found

    def features(self, text: str | None) -> list[float]:
        words, known = _words(text), self.known
        for word in set(words).difference(known):
            known[word] = self.ratio(word)
        ratios = np.fromiter(map(known.__getitem__, words), float, len(words))
        if len(known) > 1_000_000:
            known.clear()
        n = max(len(words), 1)
        above = [np.maximum(ratios - least, 0).sum() / n for least in _CLEAR]
        return [ratios.sum() / n, *np.log1p(np.multiply(above, 50)), math.log(n + 1), float(ratios.max(initial=0)), 1.0]


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learns from documents labelled `toxic` 0 or 1, at most about `rows` of them.

    Half of them give the n-gram counts; the other half, which the counts do not
    know, give the weights.  Null labels and labels without a document teach
    nothing; of several labels of one document the highest holds.
    """
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = labels.count()
    place = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = labels.withColumn("place", place * max(total / max(rows, 1), 1)).where("place < 1")
    chosen = cut_lineage(docs.select("doc_id", "text").join(chosen, "doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found[toxic].update(_words(text))
        for toxic, words in enumerate(found):
            yield pa.RecordBatch.from_arrays([pa.array([toxic] * len(words), pa.int32()), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], ["toxic", "word", "n"])

    counted = chosen.where("place < 0.5").mapInArrow(count, "toxic int, word string, n long").groupBy("toxic", "word").agg(F.sum("n"))
    words: tuple[dict, dict] = ({}, {})
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for toxic, word, n in counted.toLocalIterator():
        words[toxic][word] = n
        for gram in _grams(word):
            counts[toxic][gram] += n
    grams, contexts = log_ratios(counts)
    whole = word_ratios(words, grams, contexts)
    shared = docs.sparkSession.sparkContext.broadcast((grams, contexts, whole))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(*shared.value)
        for batch in batches:
            features = [scorer.features(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array(features, pa.list_(pa.float64()))], ["toxic", "features"])

    seen = chosen.where("place >= 0.5").select("text", "toxic").mapInArrow(describe, "toxic int, features array<double>").collect()
    return Model(grams, contexts, whole, _logistic(np.array([r.features for r in seen]), np.array([r.toxic for r in seen], float)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method; certain of 0 without any label."""
    if not len(y):
        return np.zeros(6)
    weights, keep = np.zeros(x.shape[1]), np.eye(x.shape[1]) * penalty
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + keep, x.T @ (y - p) - penalty * weights)
    return weights


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The rows with a column `score` from 0 to 1, higher for likelier toxic text.

    Only `text` is looked at, whole; a null or empty one has the score of a
    document without words.  All rows and columns stay, but a column named
    `score` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *ratios, weights = shared.value
        scorer = _Scorer(*ratios)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXT_BLOCK):
                part = batch.slice(start, _TEXT_BLOCK)
                values = np.array([scorer.features(text.as_py()) for text in part["text"]]) @ weights
                scores = 1 / (1 + np.exp(-np.clip(values, -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "score"])

    return docs.mapInArrow(judge, docs.withColumn("score", F.lit(0.0)).schema)


def score_with_training_fold(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all documents, learnt from the labels of those where `held_out` is not true."""
    held_out = F.coalesce(held_out, F.lit(False))
    model = fit(docs, labels.where(~held_out))
    return score(docs, model).withColumn("held_out", held_out)
