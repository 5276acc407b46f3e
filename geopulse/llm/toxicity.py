"""Toxicity scores from subword embeddings and a linear softmax.

A passage is the bag of its words' character n-grams. Each n-gram has an
embedding; their average goes through a linear layer and a softmax over clean
and toxic. Embeddings and layer are trained jointly. A misspelling shares most
n-grams with the word it hides, so it gets nearly the same vector. Toxic
passages are short and may sit anywhere in a long text, so a text is scored by
its worst passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import sample_texts

BUCKETS_LOG2 = 17
GRAMS = (3, 4, 5, 6)
DIMENSIONS = 8
# Words in a passage.
PASSAGE = 6
# The classifier is fitted on at most so many texts of each label.
SAMPLE_TEXTS = 2000
EPOCHS = 4
BATCH = 512
RATE = 0.5
# Texts longer than this many bytes are read in slices cut at white space.
SLICE = 1 << 15

# Lower-cases A-Z and turns the ASCII white-space characters into spaces.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\r\x0b\x0c", b"abcdefghijklmnopqrstuvwxyz     ")
SPACE = 32


def ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and passage number of every character n-gram of a text.

    N-grams are runs of bytes that lie in one word, or in one word and the
    spaces around it, which mark its start and end. A word that follows itself
    counts once, so that repetition alone makes no passage stand out.
    """
    words = (word for word, _ in groupby(text.translate(FOLD).split()))
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    if len(data) <= 2:
        return np.empty(0, np.int32), np.empty(0, np.int32)
    spaces = np.cumsum(data == SPACE, dtype=np.int32)
    wide = data.astype(np.uint32)
    buckets, passages = [], []
    rolled = wide.copy()
    for n in range(2, max(GRAMS) + 1):
        if len(data) < n:
            break
        rolled = rolled[:-1] * np.uint32(0x01000193) + wide[n - 1 :]
        if n not in GRAMS:
            continue
        # No space strictly inside; spaces[i] counts the ones up to and with i.
        inside = np.flatnonzero(spaces[n - 2 : len(data) - 1] == spaces[: len(data) - n + 1])
        mixed = (rolled[inside] + np.uint32(n)) * np.uint32(0x9E3779B1)
        buckets.append((mixed >> np.uint32(32 - BUCKETS_LOG2)).astype(np.int32))
        passages.append((spaces[inside + 1] - 1) // PASSAGE)
    return np.concatenate(buckets), np.concatenate(passages)


def slices(text: bytes) -> Iterator[bytes]:
    """A text in slices of at most ``SLICE`` bytes."""
    start = 0
    while start < len(text):
        end = min(len(text), start + SLICE)
        if end < len(text):
            cut = max(text.rfind(b" ", start, end), text.rfind(b"\n", start, end))
            end = cut if cut > start else end
        yield text[start:end]
        start = end


@dataclass
class Model:
    """``weights``: what each n-gram adds to the toxic logit of its passage.

    The layer is linear, so the average embedding times the layer equals the
    average of these weights. ``scale`` and ``shift`` turn the worst passage's
    logit into the text's.
    """

    weights: np.ndarray
    bias: float
    scale: float = 1.0
    shift: float = 0.0

    def worst(self, text: bytes) -> float:
        """The highest logit of a passage; the bias for a text without words."""
        best = -np.inf
        for part in slices(text):
            grams, passages = ngrams(part)
            if len(grams):
                total = np.bincount(passages, self.weights[grams])
                count = np.bincount(passages)
                best = max(best, float((total[count > 0] / count[count > 0]).max()))
        return self.bias + (best if np.isfinite(best) else 0.0)

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; null counts as empty."""
        logit = self.scale * self.worst((text or "").encode("utf-8", "replace")) + self.shift
        return float(1.0 / (1.0 + np.exp(-np.clip(logit, -50, 50))))


def passages_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of ``texts`` in passage order; start, length and text number of every passage."""
    grams, lengths, owners = [], [], []
    for number, text in enumerate(texts):
        for part in slices(text.encode("utf-8", "replace")):
            found, passages = ngrams(part)
            count = np.bincount(passages) if len(found) else np.empty(0, int)
            grams.append(found[np.argsort(passages, kind="stable")])
            lengths.append(count[count > 0])
            owners.append(np.full(int((count > 0).sum()), number))
    if not grams:
        return (np.empty(0, int),) * 4
    length = np.concatenate(lengths)
    return np.concatenate(grams), np.cumsum(length) - length, length, np.concatenate(owners)


def train(texts: list[str], labels: list[int], share: float | None = None, seed: int = 7) -> Model:
    """Fit embeddings and layer on labelled texts.

    A toxic text has clean passages too. The first epoch gives every passage
    the label of its text; later ones keep, of a toxic text, the passages that
    the model finds toxic, at least its worst. ``share`` is the share of toxic
    texts to expect, by default that of ``labels``. Without both labels the
    model answers that share.
    """
    truth = np.array(labels, dtype=int)
    if share is None:
        share = (truth.sum() + 0.5) / (len(truth) + 1)
    size = 1 << BUCKETS_LOG2
    grams, starts, lengths, owners = passages_of(texts)
    if len(set(labels)) < 2 or not len(grams):
        return Model(np.zeros(size, np.float32), float(np.log(share / (1 - share))) if 0 < share < 1 else 20.0 * (2 * share - 1))
    rng = np.random.default_rng(seed)
    toxic = truth[owners] == 1
    vectors = rng.normal(0, 0.1, (size, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, DIMENSIONS).astype(np.float32)  # toxic minus clean: all that a softmax over two needs
    bias = 0.0
    seen = np.full(size, 1e-6, np.float32)
    seen_layer = np.full(DIMENSIONS, 1e-6, np.float32)
    # Every fifth text only sets the curve from logit to probability, as unseen texts would.
    tuning = np.arange(len(texts)) % 5 == 0
    if len(set(truth[tuning])) < 2 or len(set(truth[~tuning])) < 2:
        tuning[:] = False
    learned = ~tuning[owners]
    use = learned.copy()
    worst = np.full(len(texts), -np.inf)
    for _ in range(EPOCHS):
        chosen = rng.permutation(np.flatnonzero(use))
        for at in range(0, len(chosen), BATCH):
            batch = chosen[at : at + BATCH]
            size_of = lengths[batch]
            first = np.cumsum(size_of) - size_of
            bag = grams[np.repeat(starts[batch] - first, size_of) + np.arange(size_of.sum())]
            mean = np.add.reduceat(vectors[bag], first) / size_of[:, None]
            error = 1 / (1 + np.exp(-np.clip(mean @ layer + bias, -30, 30))) - toxic[batch]
            pull = np.bincount(bag, np.repeat(error / size_of, size_of), size).astype(np.float32)
            touched = np.flatnonzero(pull)
            step = (error[:, None] * mean).mean(0)
            seen[touched] += pull[touched] ** 2
            vectors[touched] -= RATE * (pull[touched] / np.sqrt(seen[touched]))[:, None] * layer
            seen_layer += step**2
            layer -= 0.1 * RATE * step / np.sqrt(seen_layer)
            bias -= RATE * float(error.mean())
        weights = vectors @ layer
        logits = np.add.reduceat(weights[grams], starts) / lengths + bias
        worst[:] = -np.inf
        np.maximum.at(worst, owners, logits)
        use = learned & (~toxic | (logits >= np.minimum(worst[owners], 0)))
    model = Model(weights.astype(np.float32), bias)
    found = np.isfinite(worst) & (tuning | ~tuning.any())
    expected = np.where(truth == 1, share / truth.mean(), (1 - share) / (1 - truth.mean()))
    model.scale, model.shift = calibrate(worst[found], truth[found], expected[found])
    return model


def calibrate(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from worst-passage logit to label, by Newton's method."""
    centre, spread = logits.mean(), logits.std() + 1e-9
    x = np.stack([(logits - centre) / spread, np.ones(len(logits))], axis=1)
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (weights * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w -= np.linalg.solve(slope, x.T @ (weights * (p - labels)) + 1e-2 * w)
    return float(w[0] / spread), float(w[1] - w[0] * centre / spread)


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", texts: int = SAMPLE_TEXTS) -> Model:
    """Fit on at most ``texts`` sampled texts of each label, read whole; null labels teach nothing."""
    sample = sample_texts(docs, label, texts, key, text)
    share = docs.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0]
    return train([t for _, t in sample], [int(value == 1) for value, _ in sample], share)


def toxicity(text: Column, model: Model) -> Column:
    """Probability from 0 to 1 that a text is toxic, reading all of it."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return run(text)
