"""Token counts of whole texts, without the tokens.

Texts are cut where the tokenizer never joins what stands on both sides, and
the pieces are encoded in batches of about equal size in bytes, so that a batch
needs the same memory whether it holds one long text or many short ones. Only the
lengths leave a batch. Pieces repeat, so each is encoded once and remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geopulse.llm.common import small_batches

# White space after another character: byte-level BPE starts a new pre-token there.
# The sign before it is a letter, a digit or a visible ASCII sign, never white space.
BOUNDARY = r"(?<=[\w!-~])(?=[ \t\n])"
# Pieces that are encoded in one call, in bytes, and lengths that a task remembers.
BATCH_BYTES = 1 << 20
REMEMBERED = 200_000


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a ``tokenizer.json``; it keeps to the task's own core and never cuts or pads a text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def by_bytes(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """``texts`` in order, in lists of at most ``limit`` bytes or of one text that is longer."""
    group, size = [], 0
    for text in texts:
        length = len(text.encode())
        if group and size + length > limit:
            yield group
            group, size = [], 0
        group.append(text)
        size += length
    if group:
        yield group


class Counter:
    """Counts the tokens of texts, remembering the pieces it has met."""

    def __init__(self, tokenizer: Tokenizer, boundary: str = BOUNDARY) -> None:
        self.tokenizer = tokenizer
        self.boundary = re.compile(boundary)
        self.lengths: dict[str, int] = {}

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Number of tokens of each whole text; 0 for null and empty ones."""
        counts: list[int] = []
        for group in by_bytes((text or "" for text in texts), BATCH_BYTES):
            cut = [self.boundary.split(text) for text in group]
            if len(self.lengths) > REMEMBERED:
                self.lengths.clear()
            unknown = {piece for pieces in cut for piece in pieces if piece not in self.lengths}
            for batch in by_bytes(unknown, BATCH_BYTES):
                encoded = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
                self.lengths.update(zip(batch, map(len, encoded), strict=True))
            counts += [sum(map(self.lengths.__getitem__, pieces)) for pieces in cut]
        return counts


def count_tokens(text: Column, definition: str, boundary: str = BOUNDARY) -> Column:
    """Number of tokens of each whole text under a ``tokenizer.json``, as a long.

    ``definition`` is the content of that file. Nothing is added, cut or padded;
    strings of special tokens inside a text count as the tokenizer treats them by
    default. ``boundary`` is a pattern that matches, with no width, only between
    characters that the tokenizer never joins; the default holds for byte-level BPE.
    Null and empty texts have 0 tokens.
    """

    @F.arrow_udf("long")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(load_tokenizer(definition), boundary)
        for texts in batches:
            yield pa.array(counter.count(texts.to_pylist()), pa.int64())

    return run(text)


def with_token_counts(docs: DataFrame, definition: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Columns that already have these names are replaced.
    """
    small_batches(docs.sparkSession)
    added = {"n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"), "n_tokens": count_tokens(F.col(text), definition)}
    rest = docs.drop(*(name for name in (*added, "over_limit") if name != text))
    return rest.withColumns(added).withColumn("over_limit", F.col("n_tokens") > limit)
