"""Byte-level BPE encoding and decoding with a public rank file.

A split pattern cuts a text into pre-tokens, and each is encoded on its own. A
long text is cut into chunks that overlap and are pre-tokenised in parallel.
Where two neighbours have the same boundary in their overlap, the text can be
cut: from there on both find the same pre-tokens. The pieces between such
boundaries are then encoded, again in parallel, and put together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.common import small_batches, written

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A longer text is cut into chunks of so many characters, each with so many of the next.
CHUNK = 1 << 16
OVERLAP = 1 << 10
# Encoded pre-tokens that a task remembers.
REMEMBERED = 100_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: token bytes in base64 and rank on each line."""
    lines = (row[0].split() for row in spark.read.text(path).collect())
    return {base64.b64decode(line[0]): int(line[1]) for line in lines if len(line) == 2}


class Encoder:
    """Encodes texts with one rank table; remembers the pre-tokens it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.split = regex.compile(pattern)
        self.space = regex.compile(r"\s")
        self.coder = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, list[int]] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text that starts and ends at pre-token boundaries."""
        ids: list[int] = []
        known = self.known
        for piece in self.split.findall(text):
            found = known.get(piece)
            if found is None:
                found = self.coder.encode_ordinary(piece)
                if len(known) >= REMEMBERED:
                    known.clear()
                known[piece] = found
            ids += found
        return np.array(ids, dtype=np.int32)

    def boundaries(self, text: str) -> list[int]:
        """Where a pre-token ends with another character and the next begins with white space.

        No pre-token holds white space after another character, so these
        boundaries are the same wherever the pre-tokenisation began.
        """
        found, inked = [], False
        for match in self.split.finditer(text):
            piece = match.group()
            if inked and self.space.match(piece):
                found.append(match.start())
            inked = not self.space.match(piece[-1])
        return found


def _encoded(text: Column, ranks: dict[bytes, int], pattern: str) -> Column:
    @F.pandas_udf("array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks, pattern)
        for texts in batches:
            yield pd.Series([encoder.encode(t or "") for t in texts])

    return run(text)


def _round_trip(text: Column, ranks: dict[bytes, int], pattern: str) -> Column:
    """``ids`` of each text, and ``exact``: whether they decode to its bytes. One visit to Python does both."""

    @F.arrow_udf("ids array<int>, exact boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks, pattern)
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            ids = [encoder.encode(t) for t in texts]
            exact = [encoder.coder.decode_bytes(i.tolist()) == t.encode() for i, t in zip(ids, texts, strict=True)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            yield pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return run(text)


def _seams(text: Column, ranks: dict[bytes, int], pattern: str) -> Column:
    """Boundaries in a chunk's first ``OVERLAP`` characters, and in those it shares with the next chunk."""

    @F.pandas_udf("head array<int>, tail array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(ranks, pattern)
        for texts in batches:
            found = [encoder.boundaries(t) for t in texts]
            yield pd.DataFrame(
                {
                    "head": [[b for b in bounds if b <= OVERLAP] for bounds in found],
                    "tail": [[b - CHUNK for b in bounds if b > CHUNK] for bounds in found],
                }
            )

    return run(text)


def _encode_long(long: DataFrame, ranks: dict[bytes, int], text: str, out: str, pattern: str, exact: str | None) -> DataFrame:
    # A document travels as one column, so its columns may have any names.
    rows = written(long.select(F.struct("*").alias("_doc"), F.monotonically_increasing_id().alias("_row")), "long-texts")
    bodies = rows.select("_row", F.regexp_extract_all(F.col("_doc")[text], F.lit(f"(?s).{{1,{CHUNK}}}"), 0).alias("_bodies"))
    chunks = bodies.select(
        "_row",
        F.posexplode(
            F.transform("_bodies", lambda body, i: F.struct(body.alias("body"), F.coalesce(F.substring(F.get("_bodies", i + 1), 1, OVERLAP), F.lit("")).alias("more")))
        ).alias("_chunk", "_part"),
    ).select("_row", "_chunk", "_part.body", "_part.more")
    seams = chunks.repartition("_row", "_chunk").withColumn("_seam", _seams(F.concat("body", "more"), ranks, pattern))
    order = Window.partitionBy("_row").orderBy("_chunk")
    cuts = seams.withColumn(
        "_cut", F.when(F.col("_chunk") == 0, 0).otherwise(F.array_min(F.array_intersect("_seam.head", F.lag("_seam.tail").over(order))))
    )
    # A chunk without a common boundary stays joined to the one before it.
    following = F.lead(F.substring(F.col("body"), F.lit(1), F.coalesce("_cut", F.lit(0)))).over(order)
    pieces = cuts.select(
        "_row",
        "_chunk",
        F.sum(F.col("_cut").isNotNull().cast("int")).over(order).alias("_piece"),
        F.concat(F.substring(F.col("body"), F.coalesce("_cut", F.lit(0)) + 1, F.lit(CHUNK)), F.coalesce(following, F.lit(""))).alias("_text"),
    )
    joined = pieces.groupBy("_row", "_piece").agg(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))).alias("_parts"))
    content = F.array_join("_parts._text", "")
    if exact:
        encoded = joined.select("_row", "_piece", _round_trip(content, ranks, pattern).alias("_found")).select("_row", "_piece", "_found.*")
    else:
        encoded = joined.select("_row", "_piece", _encoded(content, ranks, pattern).alias("ids"), F.lit(True).alias("exact"))
    whole = encoded.groupBy("_row").agg(F.flatten(F.array_sort(F.collect_list(F.struct("_piece", "ids")))["ids"]).alias("_ids"), F.every("exact").alias("_exact"))
    added = [F.col("_ids").alias(out)] + ([F.col("_exact").alias(exact)] if exact else [])
    return rows.join(whole, "_row").select(*(F.col("_doc")[c].alias(c) for c in long.columns), *added)


def encode(
    docs: DataFrame, ranks: dict[bytes, int], text: str = "text", out: str = "token_ids", pattern: str = PATTERN, exact: str | None = None
) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``out``, as an array of ints.

    Null and empty texts give an empty array. Strings of special tokens are
    ordinary text. A column that is already called ``out`` is replaced, and so is
    ``exact``, if that is given: it tells whether the ids decode to the text's bytes.
    """
    small_batches(docs.sparkSession)
    docs = docs.drop(*filter(None, (out, exact)))
    is_long = F.coalesce(F.length(text) > CHUNK, F.lit(False))
    short = docs.filter(~is_long)
    if exact:
        found = short.select(F.struct("*").alias("_doc"), _round_trip(F.col(text), ranks, pattern).alias("_found"))
        short = found.select(*(F.col("_doc")[c].alias(c) for c in docs.columns), F.col("_found.ids").alias(out), F.col("_found.exact").alias(exact))
    else:
        short = short.withColumn(out, _encoded(F.col(text), ranks, pattern))
    return short.unionByName(_encode_long(docs.filter(is_long), ranks, text, out, pattern, exact))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for; null gives none. An id without a rank is an error."""

    @F.pandas_udf("binary")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in ranks.items()}
        for batch in batches:
            yield pd.Series([b"" if row is None else b"".join([tokens[i] for i in row.tolist()]) for row in batch])

    return run(ids)
