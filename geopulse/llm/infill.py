"""Fill-in-the-middle: documents rearranged so that a model learns to write a missing middle.

A document is a piece table: a list of spans over buffers that never change, its
own text and the sentinels. Cutting splits a span, an arrangement permutes the
spans and puts sentinels between them, and the inverse permutation gives the text
back. Digests read the spans in order, so no copy of the text is made for them.

Two arrangements are used, with P, S and M for the sentinels before the prefix, the
suffix and the middle:

``psm``  P prefix S suffix M middle
``spm``  S suffix P prefix M middle
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
# Which part (0 prefix, 1 middle, 2 suffix) follows each sentinel of an arrangement.
ARRANGEMENTS = {"psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)), "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1))}

# Of all documents, the share that is rearranged, and of those the share in ``spm``, in percent.
REARRANGED = 50
SUFFIX_FIRST = 80

# ASCII white space, which ends a unit.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

RESULT = pa.struct(
    {"text": pa.string(), "form": pa.string(), "n": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "sha256": pa.string()}
)


class Span(NamedTuple):
    """Bytes ``start`` to ``stop`` of a buffer."""

    buffer: memoryview
    start: int
    stop: int

    def view(self) -> memoryview:
        return self.buffer[self.start : self.stop]


class Pieces(list[Span]):
    """A document as spans in reading order."""

    @classmethod
    def over(cls, text: bytes) -> Pieces:
        return cls([Span(memoryview(text), 0, len(text))])

    def cut(self, *places: int) -> Pieces:
        """The same document with a span border at each of the ``places``, in increasing order.

        A border is added even where one stands, so a document of one span cut at
        two places always has three.
        """
        spans, position, left = Pieces(), 0, list(places)
        for span in self:
            start = span.start
            while left and left[0] <= position + span.stop - span.start:
                middle = span.start + left.pop(0) - position
                spans.append(span._replace(start=start, stop=middle))
                start = middle
            spans.append(span._replace(start=start))
            position += span.stop - span.start
        return spans

    def arrange(self, form: str) -> Pieces:
        """Prefix, middle and suffix in the order of ``form``, each after its sentinel."""
        return Pieces(span for sentinel, part in ARRANGEMENTS[form] for span in (Span(memoryview(sentinel), 0, len(sentinel)), self[part]))

    def digest(self) -> str:
        """SHA-256 of the document, fed span by span."""
        state = hashlib.sha256()
        for span in self:
            state.update(span.view())
        return state.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(span.view() for span in self)


def restored(output: bytes, form: str) -> Pieces:
    """The original document as spans over a rearranged one."""
    if form not in ARRANGEMENTS:
        return Pieces.over(output)
    parts: dict[int, Span] = {}
    arrangement = ARRANGEMENTS[form]
    starts = [0]
    for sentinel, _ in arrangement[1:]:
        starts.append(output.index(sentinel, starts[-1] + len(sentinel)))
    for (sentinel, part), start, stop in zip(arrangement, starts, [*starts[1:], len(output)], strict=True):
        parts[part] = Span(memoryview(output), start + len(sentinel), stop)
    return Pieces(parts[part] for part in sorted(parts))


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a text ends: a word with the white space before it, or white space at the end."""
    space = SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def draws(key: object, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 that the seed and the document's key decide."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: bytes, key: object, seed: int, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> tuple[Pieces, str, int, int, int]:
    """A document's pieces, its form, its number of units, and where its prefix and its middle end.

    The form is ``plain``, and the document unchanged, for an empty text, for one
    that holds a sentinel, and for those that are not drawn.
    """
    ends = unit_ends(text)
    n = len(ends)
    first, second, chance, kind = draws(key, seed)
    document = Pieces.over(text)
    if not text or chance % 100 >= rearranged or any(s in text for s in SENTINELS):
        return document, "plain", n, 0, 0
    low, high = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
    form = "spm" if kind % 100 < suffix_first else "psm"
    return document.cut(low, high).arrange(form), form, n, low, high


def fill_in_middle(
    text: Column, key: Column, seed: int = 42, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST
) -> Column:
    """Each whole document arranged for learning to fill in its middle.

    A struct: ``text``, the result; ``form``, one of
    ``plain``, ``psm`` and ``spm``; ``n``, the document's units, which are words with the
    white space before them; ``prefix_chars`` and ``middle_chars``, in code points, null for
    plain documents; and ``sha256`` of the result. The seed and the key's text decide
    everything drawn, so reruns agree. A null text counts as empty, a null key as ''.
    """

    def arranged(data: bytes, name: str | None) -> dict:
        pieces, form, n, low, high = rearrange(data, name, seed, rearranged, suffix_first)
        sizes = {} if form == "plain" else {"prefix_chars": len(data[:low].decode()), "middle_chars": len(data[low:high].decode())}
        return {"text": bytes(pieces), "form": form, "n": n, "sha256": pieces.digest()} | sizes

    @F.arrow_udf("text string, form string, n long, prefix_chars long, middle_chars long, sha256 string")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            yield pa.array([arranged(_data(t), k.as_py()) for t, k in zip(texts, keys, strict=True)], RESULT)

    return run(text, key.cast("string"))


def restore(output: Column, form: Column) -> Column:
    """The original texts, from what :func:`fill_in_middle` returned."""
    return _read_back(output, form, bytes)


def restored_digest(output: Column, form: Column) -> Column:
    """SHA-256 of the original texts, without building them."""
    return _read_back(output, form, Pieces.digest)


def _data(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def _read_back(output: Column, form: Column, read: Callable[[Pieces], bytes | str]) -> Column:
    @F.arrow_udf("string")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            yield pa.array([read(restored(_data(o), f.as_py())) for o, f in zip(outputs, forms, strict=True)], pa.string())

    return run(output, form)
