"""A counting quotient filter: a compact multiset of fingerprints.

A fingerprint is split into a quotient, which names its home slot, and a
remainder, which is stored. Remainders of one quotient form a sorted run; runs
follow one another in quotient order, each at its home slot or, where that is
taken, right after the run before. Two bits per slot (``occupied``: the quotient
of this slot has a run; ``run_end``: a run ends here) are enough to give every
stored remainder its quotient back. Next to each remainder stands its count.

Since runs are in quotient order and sorted inside, reading a filter from front
to back yields its fingerprints in order, and filters merge like sorted lists,
without access to the data and without loss.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CountingQuotientFilter:
    """The slots in use, with their flags; a remainder has ``remainder_bits`` bits."""

    remainder_bits: int
    occupied: np.ndarray
    run_end: np.ndarray
    used: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> CountingQuotientFilter:
        """From fingerprints of ``bits`` bits in any order, each standing ``counts`` times; repeats add up.

        A quarter more slots than fingerprints are planned; the remainder takes the bits that the quotient leaves.
        """
        order = np.argsort(fingerprints, kind="stable")
        ranked = fingerprints[order].astype(np.uint64)
        first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]]) if len(ranked) else np.empty(0, int)
        distinct = ranked[first]
        quotient_bits = min(bits - 1, max(3, int(np.ceil(np.log2(max(1, len(distinct)) * 1.25)))))
        remainder_bits = bits - quotient_bits
        totals = np.add.reduceat(counts[order].astype(np.int64), first) if len(first) else np.empty(0, np.int64)
        quotients = (distinct >> np.uint64(remainder_bits)).astype(np.int64)
        # Linear probing in order: a slot is its home, or the one after the slot before.
        steps = np.arange(len(distinct))
        slots = steps + np.maximum.accumulate(quotients - steps) if len(distinct) else steps
        size = max(1 << quotient_bits, int(slots[-1]) + 1 if len(slots) else 0)
        occupied, run_end, used = np.zeros(size, bool), np.zeros(size, bool), np.zeros(size, bool)
        occupied[quotients] = True
        used[slots] = True
        run_end[slots[np.r_[quotients[1:] != quotients[:-1], True]] if len(slots) else slots] = True
        return cls(remainder_bits, occupied, run_end, used, distinct & np.uint64((1 << remainder_bits) - 1), totals)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct fingerprints in ascending order, and their counts."""
        ends = self.run_end[self.used]
        run = np.cumsum(ends) - ends
        quotients = np.flatnonzero(self.occupied)[run] if len(run) else np.empty(0, int)
        return (quotients.astype(np.uint64) << np.uint64(self.remainder_bits)) | self.remainders, self.counts

    def to_bytes(self) -> bytes:
        """Three bits a slot, then remainders in as few bytes as they need, then counts of one byte or, from 255, nine."""
        small = np.minimum(self.counts, 255).astype(np.uint8)
        head = np.array([len(self.occupied), len(self.remainders), self.remainder_bits], np.int64)
        bits = [np.packbits(x).tobytes() for x in (self.occupied, self.run_end, self.used)]
        width = (self.remainder_bits + 7) // 8
        short = self.remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        return b"".join([head.tobytes(), *bits, short.tobytes(), small.tobytes(), self.counts[small == 255].tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        size, stored, remainder_bits = (int(x) for x in np.frombuffer(data, np.int64, 3))
        at, width = 24, (size + 7) // 8
        flags = []
        for _ in range(3):
            flags.append(np.unpackbits(np.frombuffer(data, np.uint8, width, at), count=size).astype(bool))
            at += width
        width = (remainder_bits + 7) // 8
        remainders = np.zeros((stored, 8), np.uint8)
        remainders[:, :width] = np.frombuffer(data, np.uint8, stored * width, at).reshape(-1, width)
        at += stored * width
        small = np.frombuffer(data, np.uint8, stored, at)
        counts = small.astype(np.int64)
        counts[small == 255] = np.frombuffer(data[at + stored :], np.int64)
        return cls(remainder_bits, *flags, remainders.view("<u8").ravel(), counts)


def merge(filters: Iterable[CountingQuotientFilter], bits: int) -> CountingQuotientFilter:
    """One filter with the counts of all; the filters may have different sizes."""
    items = [each.items() for each in filters]
    fingerprints = np.concatenate([np.empty(0, np.uint64), *(f for f, _ in items)])
    return CountingQuotientFilter.build(fingerprints, np.concatenate([np.empty(0, np.int64), *(c for _, c in items)]), bits)
