"""Exact duplicates of whole texts.

Every partition summarises the fingerprints of its texts in counting quotient
filters, one for each range of fingerprints. Filters of one range merge without
loss, and fingerprints that count more than one text are suspects. Only texts
with a suspect fingerprint are compared byte by byte; all others are unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import written
from geopulse.llm.quotient import CountingQuotientFilter, merge

FINGERPRINT_BITS = 56
# About so many rows fall into one range of fingerprints, whatever the number of rows.
ROWS_A_RANGE = 1 << 18
# A partition hands over its filters after so many rows, which bounds its memory.
ROWS_A_FILTER = 1 << 20


def fingerprint(text: Column) -> Column:
    """56-bit hash of a text as a non-negative long; null counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - FINGERPRINT_BITS)


def repeated_fingerprints(prints: DataFrame, column: str, rows: int) -> DataFrame:
    """Values of the fingerprint ``column`` that stand in more than one row, each once.

    ``rows`` is about the number of rows; it sets into how many ranges the
    fingerprints are cut for merging. No more than one range is ever in one task.
    """
    range_bits = max(3, (rows // ROWS_A_RANGE).bit_length())
    bits = FINGERPRINT_BITS - range_bits

    def filters(values: np.ndarray) -> pa.RecordBatch:
        found, counts = np.unique(values.astype(np.uint64), return_counts=True)
        ranges = (found >> np.uint64(bits)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
        low = found & np.uint64((1 << bits) - 1)
        packed = [
            CountingQuotientFilter.build(low[a:b], counts[a:b], bits).to_bytes()
            for a, b in zip(starts, [*starts[1:], len(found)], strict=True)
        ]
        return pa.RecordBatch.from_pydict({"range": pa.array(ranges[starts], pa.int64()), "filter": pa.array(packed, pa.binary())})

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False))
            if sum(map(len, held)) >= ROWS_A_FILTER:
                yield filters(np.concatenate(held))
                held.clear()
        if sum(map(len, held)):
            yield filters(np.concatenate(held))

    def suspects(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        merged = merge(map(CountingQuotientFilter.from_bytes, frame["filter"]), bits)
        found, counts = merged.items()
        return pd.DataFrame({column: (found[counts > 1] | np.uint64(int(key[0]) << bits)).astype(np.int64)})

    return (
        prints.select(column)
        .mapInArrow(summarise, "range long, filter binary")
        .groupBy("range")
        .applyInPandas(suspects, f"{column} long")
    )


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's group of equal texts: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when their bytes are. A null text counts as empty. Of equal
    texts the row with the largest key stays; rows that repeat that key and text
    stay too. A group whose keys are all null keeps all its rows. Other
    columns of ``docs`` are not read.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    digests = written(
        docs.select(F.col(key), fingerprint(F.col(text)).alias("_print"), F.sha2(whole, 256).alias("text_sha256")), "digests"
    )
    # Written, so that Spark knows their size: few suspects reach the texts by broadcast, and no text is shuffled for them.
    suspects = written(repeated_fingerprints(digests, "_print", digests.count()), "suspects")
    # Only texts with a suspect fingerprint are grouped by their bytes. Copies
    # inside one task become one row before the shuffle.
    groups = (
        docs.select(F.col(key).alias("_key"), whole.alias("_text"), fingerprint(F.col(text)).alias("_print"))
        .join(suspects, "_print", "left_semi")
        .groupBy("_text")
        .agg(F.max("_key").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .filter("group_size > 1")
        .select(F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return digests.join(groups, "text_sha256", "left").select(
        F.col(key),
        F.coalesce("keep_id", F.col(key)).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col(key) == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that ``duplicate_groups`` does not keep."""
    copies = duplicate_groups(docs, key, text).filter(~F.col("kept"))
    gone = written(copies.select(F.col(key).alias("_key"), F.col("text_sha256").alias("_sha")), "copies")
    # A document travels as one column, so its columns may have any names.
    rows = docs.select(F.struct("*").alias("_doc"), F.col(key).alias("_own"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("_digest"))
    left = rows.join(gone, F.col("_own").eqNullSafe(F.col("_key")) & (F.col("_digest") == F.col("_sha")), "left_anti")
    return left.select(*(F.col("_doc")[c].alias(c) for c in docs.columns))
