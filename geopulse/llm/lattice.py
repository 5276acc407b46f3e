"""Unigram lattice over subword pieces: the probability of a word over all its segmentations.

Words are byte strings with a leading space. A piece is a byte string with a
probability; all 256 single bytes are pieces, so every word has a segmentation.
Many words are scored at once: they stand as rows of a padded matrix, and one
step of the recursion moves all of them one byte ahead.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import sentencepiece

# Cells of a padded matrix of words.
CELLS = 1 << 19
# Slots of the table that finds a piece by its hash: eight times the usual vocabulary.
SLOT_BITS = 18
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> list[tuple[bytes, float]]:
    """Pieces of a SentencePiece vocabulary with their scores; control pieces are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    out = []
    for i in range(model.get_piece_size()):
        if model.is_control(i) or model.is_unknown(i):
            continue
        piece = bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        out.append((piece, model.get_score(i)))
    return out


def _hash(data: np.ndarray) -> np.ndarray:
    return (data ^ (data >> np.uint64(29))) * FACTOR


class Lattice:
    """Pieces with log probabilities, ready to score words."""

    def __init__(self, pieces: list[bytes], log_probability: np.ndarray) -> None:
        self.pieces = pieces
        self.log_probability = np.append(log_probability, -np.inf)  # the last stands for no piece
        self.longest = max(map(len, pieces))
        self.slots = np.zeros(1 << SLOT_BITS, np.uint64)
        self.owner = np.full(1 << SLOT_BITS, len(pieces), np.int32)
        for number, piece in enumerate(pieces):
            value = np.zeros(1, np.uint64)
            for byte in piece:
                value = value * np.uint64(0x100000001B3) + np.uint64(byte + 1)
            value = _hash(value + np.uint64(len(piece)))
            slot = int(value[0] >> np.uint64(64 - SLOT_BITS))
            while self.owner[slot] < len(pieces):
                slot = (slot + 1) % len(self.slots)
            self.slots[slot], self.owner[slot] = value[0], number

    def with_probabilities(self, log_probability: np.ndarray) -> Lattice:
        """The same pieces with other log probabilities."""
        other = copy.copy(self)
        other.log_probability = np.append(log_probability, -np.inf)
        return other

    def _find(self, values: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or the number that stands for none."""
        values = _hash(values)
        slot = (values >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        found = np.where(self.slots[slot] == values, self.owner[slot], -1)
        found[(found < 0) & (self.owner[slot] == len(self.pieces))] = len(self.pieces)
        open_ = np.flatnonzero(found < 0)
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self.slots)
            here = slot[open_]
            hit, empty = self.slots[here] == values[open_], self.owner[here] == len(self.pieces)
            found[open_[hit]] = self.owner[here[hit]]
            found[open_[empty & ~hit]] = len(self.pieces)
            open_ = open_[~hit & ~empty]
        return found

    def _batches(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Row numbers, lengths and piece numbers by length and start, for words of about one length."""
        lengths = np.array([len(w) + 1 for w in words])
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            upto = at + max(1, CELLS // int(lengths[order[at]]))
            upto = min(upto, int(np.searchsorted(lengths[order], 1.25 * lengths[order[at]] + 1, side="right")), len(order))
            rows = order[at:upto]
            at = upto
            width = int(lengths[rows[-1]])
            text = b"".join([(b" " + words[i]).ljust(width, b"\0") for i in rows])
            data = np.frombuffer(text, np.uint8).reshape(len(rows), width).T.astype(np.uint64) + np.uint64(1)
            found = np.full((min(self.longest, width), width, len(rows)), len(self.pieces), np.int32)
            rolled = np.zeros_like(data)
            for n in range(1, found.shape[0] + 1):
                rolled = rolled[: width - n + 1] * np.uint64(0x100000001B3) + data[n - 1 :]
                found[n - 1, : width - n + 1] = self._find((rolled + np.uint64(n)).ravel()).reshape(rolled.shape)
            yield rows, lengths[rows], found

    def _forward(self, found: np.ndarray) -> np.ndarray:
        """Log probability of every prefix; row t covers t bytes."""
        width, words = found.shape[1:]
        alpha = np.full((width + 1, words), -np.inf)
        alpha[0] = 0
        for t in range(1, width + 1):
            spans = range(1, min(len(found), t) + 1)
            ways = np.stack([alpha[t - n] + self.log_probability[found[n - 1, t - n]] for n in spans])
            alpha[t] = _log_sum(ways)
        return alpha

    def score(self, words: list[bytes]) -> np.ndarray:
        """Natural log of every word's probability, summed over its segmentations."""
        out = np.zeros(len(words))
        for rows, lengths, found in self._batches(words):
            out[rows] = self._forward(found)[lengths, np.arange(len(rows))]
        return out

    def expected(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` times every word, on average over segmentations."""
        total = np.zeros(len(self.pieces) + 1)
        for rows, lengths, found in self._batches(words):
            width = found.shape[1]
            alpha = self._forward(found)
            whole = alpha[lengths, np.arange(len(rows))]
            beta = np.full((width + 1, len(rows)), -np.inf)
            beta[lengths, np.arange(len(rows))] = 0
            for t in range(width - 1, -1, -1):
                spans = range(1, min(len(found), width - t) + 1)
                used = np.stack([found[n - 1, t] for n in spans])
                after = np.stack([beta[t + n] for n in spans]) + self.log_probability[used]
                total += np.bincount(used.ravel(), (np.exp(alpha[t] + after - whole) * counts[rows]).ravel(), len(total))
                beta[t] = np.where(lengths == t, 0, _log_sum(after))
        return total[:-1]


def _log_sum(ways: np.ndarray) -> np.ndarray:
    """Log of the sum of exponentials along the first axis; minus infinity where all are."""
    top = ways.max(axis=0)
    safe = np.where(np.isfinite(top), top, 0)
    with np.errstate(divide="ignore"):
        return np.log(np.exp(ways - safe).sum(axis=0)) + safe
