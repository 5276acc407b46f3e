"""Ordered listings: pages, sorts with null placement, letter-only keys, shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.config import DOCUMENT_COLUMNS
from geopulse.functions.text import alpha_sort_key
from geopulse.operators.ranking import top_rows, with_position

MISSING = ("last", "first", "default")
# Up to so many rows from the start, a page is found without numbering the whole result.
SHALLOW_ROWS = 10_000


def page_documents(df: DataFrame, rows: int = 10, offset: int = 0) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + rows`` in id order, with ``pos``."""
    order = [F.col("id").asc()]
    # Only ids are numbered; the page's documents are joined back. A first page keeps
    # the rows before it in one task, a deep one numbers all of them where they are.
    if offset + rows <= SHALLOW_ROWS:
        numbered = top_rows(df.select("id"), order, offset + rows, "pos", as_long=True)
    else:
        numbered = with_position(df.select("id"), order, "pos")
    page = numbered.filter(F.col("pos").between(offset + 1, offset + rows))
    return df.join(page, "id").select("pos", *DOCUMENT_COLUMNS)


def null_placed(col: Column, ascending: bool, missing: str) -> Column:
    """A sort order with nulls last, first, or by default (first when ascending)."""
    if missing not in MISSING:
        raise ValueError(f"missing must be one of {MISSING}")
    nulls_first = missing == "first" or (missing == "default" and ascending)
    if ascending:
        return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()
    return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()


def sort_documents(df: DataFrame, field: str = "folder", ascending: bool = True, missing: str = "last", key: str = "query_id") -> DataFrame:
    """Every row with its position by ``field``, then by ``key``."""
    order = [null_placed(F.col(field), ascending, missing), F.col(key).asc()]
    return with_position(df, order, "pos").select("pos", key, F.col(field).alias("value"))


def sort_alpha_only(df: DataFrame, field: str = "city") -> DataFrame:
    """Every row with its position by the letter-only key of ``field``, then id."""
    keyed = df.select("id", alpha_sort_key(F.col(field)).alias("sort_key"))
    order = [F.col("sort_key").asc_nulls_last(), F.col("id").asc()]
    return with_position(keyed, order, "pos").select("pos", "id", "sort_key")


def shuffle_documents(df: DataFrame, seed: int = 7, k: int | None = 100) -> DataFrame:
    """Rows in an order fixed by the seed and each row's id; the first ``k``.

    The key is a 64-bit hash of (seed, id): it does not depend on partitions
    or file layout, and adding rows never reorders the others.
    """
    keyed = df.withColumn("_key", F.xxhash64(F.lit(int(seed)), F.col("id")))
    order = [F.col("_key").asc(), F.col("id").asc()]
    if k is None:
        ranked = with_position(keyed, order, "pos")
    else:
        ranked = top_rows(keyed, order, k, "pos", as_long=True)
    return ranked.select("pos", *DOCUMENT_COLUMNS)
