"""Log probability of whole texts under a subword lattice model.

The pieces of an existing vocabulary weigh all segmentations of a word; their
probabilities are re-estimated from the distinct words of the training texts.
A word seen in training is also a piece of its own, with its discounted share of
the training tokens; the discount is what all segmentations together share.

The word counts of the corpus stay a distributed table. Words that make up a
large share of all tokens are few, whatever the corpus, so they are scored
where the text is; only the others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import written
from geopulse.llm.lattice import Lattice, read_pieces

# Taken off the count of every seen word and given to the segmentations.
DISCOUNT = 0.75
ROUNDS = 2
# A word with at least one in so many tokens is frequent; so there are at most so many frequent words.
FREQUENT = 1 << 20
# Distinct words that a task holds before it hands over their counts.
HELD_WORDS = 400_000
# Words, and bytes of them, that the lattice takes at once; a long word ends a group early.
LATTICE_WORDS = 1 << 15
LATTICE_BYTES = 1 << 22


@dataclass
class Model:
    """``words`` has ``word``, ``count``, ``base`` and ``score`` (log10) of every word of all texts."""

    words: DataFrame
    train_tokens: int
    distinct: int
    ends: int

    @property
    def base_end(self) -> float:
        return math.log10((self.ends + 1) / (self.train_tokens + self.distinct + 1))

    @property
    def end(self) -> float:
        return math.log10((self.ends + 1) / (self.train_tokens + 2))


def _words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; null counts as empty."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_counts(docs: DataFrame, text: str, train: Column) -> DataFrame:
    """``word`` and ``count`` in the training rows, for the words of all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        other: set[bytes] = set()

        def handed_over() -> pa.RecordBatch:
            rest = [w for w in other if w not in seen]
            arrays = [pa.array([*seen, *rest], pa.binary()), pa.array([*seen.values(), *[0] * len(rest)], pa.int64())]
            seen.clear()
            other.clear()
            return pa.RecordBatch.from_arrays(arrays, names=["word", "count"])

        for batch in batches:
            for content, learn in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                (seen if learn else other).update(_words(content.as_py()))
                if len(seen) + len(other) > HELD_WORDS:
                    yield handed_over()
        if seen or other:
            yield handed_over()

    counted = docs.select(text, train.alias("_train")).mapInArrow(run, "word binary, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches: a step of the lattice costs about the same for few words as for many."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= LATTICE_WORDS or sum(b.nbytes for b in held) >= LATTICE_BYTES:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _fit_pieces(words: DataFrame, vocabulary: str) -> Lattice:
    """Lattice whose piece probabilities are re-estimated on the distinct words of training.

    The vocabulary's scores give the first weights. A vocabulary made by merging
    scores its pieces by rank, so a weight falls with the rank of the score.
    """
    scores: dict[bytes, float] = {}
    for piece, score in read_pieces(vocabulary):
        scores[piece] = max(score, scores.get(piece, -math.inf))
    pieces = sorted(scores, key=lambda p: (-scores[p], p))
    lattice = Lattice(pieces, _log_shares(1 / (np.arange(len(pieces)) + 100.0)))
    for _ in range(ROUNDS):

        def expected(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(lattice.pieces))
            for batch in _gathered(batches):
                found = batch.column(0).to_pylist()
                total += lattice.expected(found, np.ones(len(found)))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["piece", "used"])

        # One row per piece of the vocabulary.
        rows = words.filter("count > 0").select("word").mapInArrow(expected, "piece long, used double").groupBy("piece").agg(F.sum("used")).collect()
        used = np.full(len(pieces), 1e-3)
        for piece, amount in rows:
            used[piece] += amount
        lattice = lattice.with_probabilities(_log_shares(used))
    return lattice


def _log_shares(weights: np.ndarray) -> np.ndarray:
    return np.log(weights / weights.sum())


def learn(docs: DataFrame, vocabulary: str, train: Column, text: str = "text") -> Model:
    """Count the words of all ``docs`` and fit the pieces; only rows where ``train`` holds are learned from.

    ``vocabulary`` is the path of a SentencePiece model that the driver can open.
    """
    words = written(word_counts(docs, text, train), "word-counts")
    ends = docs.filter(train).count()
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    tokens, distinct = total + ends, distinct + (ends > 0)
    lattice = _fit_pieces(words, vocabulary)
    shared = DISCOUNT * distinct / tokens if tokens else 1.0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            count = batch.column(1).to_numpy(zero_copy_only=False)
            pieces = lattice.score(batch.column(0).to_pylist()) + math.log(shared)
            with np.errstate(divide="ignore"):
                own = np.log(np.maximum(count - DISCOUNT, 0) / max(tokens, 1))
            base = np.log10((count + 1) / (tokens + distinct + 1))
            both = np.logaddexp(own, pieces) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(base), pa.array(both)], names=["word", "count", "base", "score"])

    scored = words.select("word", "count").mapInArrow(score, "word binary, count long, base double, score double")
    return Model(written(scored, "word-scores"), tokens, distinct, ends)


def score_texts(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    Every text is its words and one end. Null counts as empty. ``docs`` must be
    among the texts whose words the model has counted.
    """
    often = model.words.filter(F.col("count") >= max(1.0, model.train_tokens / FREQUENT)).select("word", "base", "score")
    frequent = {bytes(w): (b, s) for w, b, s in often.collect()}
    base_end, end, end_known = model.base_end, model.end, int(model.ends > 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, rare, times_rare, upto = [], [], [], [0]
            for content in batch.column(1):
                words = _words(content.as_py())
                base, score, known = base_end, end, end_known
                for word, times in Counter(words).items():
                    found = frequent.get(word)
                    if found is None:
                        rare.append(word)
                        times_rare.append(times)
                    else:
                        base += times * found[0]
                        score += times * found[1]
                        known += times
                upto.append(len(rare))
                rows.append((len(words) + 1, known, base, score))
            columns = zip(*rows, strict=True) if rows else [()] * 4
            sums = [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)]
            pairs = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times_rare, pa.int32())], ["word", "times"])
            yield pa.RecordBatch.from_arrays([batch.column(0), *sums, pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pairs)], names=names)

    names = ["_key", "n_tokens", "n_known", "base_score", "score", "rare"]
    key_type = docs.schema[key].dataType
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    schema = f"_key {key_type.simpleString()}, n_tokens long, n_known long, base_score double, score double, rare array<struct<word: binary, times: int>>"
    partial = written(docs.select(key, text).mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    rare = partial.select("_row", F.explode("rare").alias("_one")).select("_row", "_one.word", "_one.times")
    sums = (
        rare.join(model.words, "word")
        .groupBy("_row")
        .agg(
            F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("_known"),
            F.sum(F.col("times") * F.col("base")).alias("_base"),
            F.sum(F.col("times") * F.col("score")).alias("_score"),
        )
    )
    rows = partial.drop("rare").join(sums, "_row", "left")
    return rows.select(
        F.col("_key").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
    )
