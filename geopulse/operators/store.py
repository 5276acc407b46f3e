"""The document store: upserts, compaction and change reports.

Plain Parquet has no MERGE, so an upsert is a Spark job: the base rows and
the new versions are unioned, each with an arrival order (the base before
every message), and the latest row per id is kept. The result is written as
a new table version; the old one is left as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.config import COMPARED_COLUMNS, DOCUMENT_COLUMNS
from geopulse.functions.timeparse import utc_date
from geopulse.operators.ingest import check_messages, computed_once, latest_per_key, one_object, the_object, valid_documents

# Arrival order given to rows of an existing store: before any message.
BASE_ORDER = -(2**63)


def newest_versions(versions: DataFrame) -> DataFrame:
    """The latest of ``versions`` (``seq`` plus document columns) per id."""
    return latest_per_key(versions.select("seq", *DOCUMENT_COLUMNS), "id", "seq").select(*DOCUMENT_COLUMNS)


def upsert(base: DataFrame, newest: DataFrame) -> DataFrame:
    """Documents of ``base`` (one row per id) with ``newest`` applied.

    ``newest`` holds one resolved version per id, all arriving after the
    base, so only its ids change. The base is anti-joined against them and
    passed through; Spark broadcasts ``newest`` when its measured size
    allows, so a small batch merged into a large store never shuffles the
    store.
    """
    kept = base.select(*DOCUMENT_COLUMNS).join(newest.select("id"), "id", "left_anti")
    return kept.unionByName(newest.select(*DOCUMENT_COLUMNS))


def merge_documents(base: DataFrame, messages: DataFrame) -> DataFrame:
    """Upsert the valid messages into ``base``: one row per id, latest wins.

    Self-contained and lazy; jobs that also write rejects validate the
    messages once into a table and call :func:`upsert` on it instead.
    """
    return upsert(base, newest_versions(valid_documents(check_messages(messages), keep=("seq",))))


_NOTICE = T.StructType(
    [T.StructField("delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id_str", T.VariantType())]))]))]
)


def deleted_ids(messages: DataFrame) -> DataFrame:
    """``id``: the posts that delete notices among ``messages`` name, each once.

    A notice is a UTF-8 JSON object with a string at ``delete.status.id_str``.
    """
    value = F.col("value").cast("string")
    # Few messages are notices; only those that can hold the key, as it is or escaped, are parsed.
    possible = messages.filter(F.is_valid_utf8(value) & (F.contains(value, F.lit("delete")) | F.contains(value, F.lit("\\u")))).select(value.alias("value"))
    named = computed_once(possible, the_object(one_object(F.col("value"), _NOTICE))["delete"]["status"]["id_str"], "_named")
    return named.filter(F.schema_of_variant("_named") == "STRING").select(F.variant_get("_named", "$", "string").alias("id")).distinct()


def remove_deleted(docs: DataFrame, messages: DataFrame) -> DataFrame:
    """``docs`` without the posts that any delete notice names.

    A notice holds for good: it also removes a post that arrived, or arrived again,
    after it. Removing twice is the same as once.
    """
    return docs.join(deleted_ids(messages), "id", "left_anti")


def with_day(docs: DataFrame) -> DataFrame:
    """Add ``day``, the UTC date of ``created_at``: the store's partition column."""
    return docs.withColumn("day", utc_date(F.col("created_at")))


def with_changed(docs: DataFrame, before: DataFrame) -> DataFrame:
    """``docs`` with ``day`` and ``changed``: whether the day's rows differ in any value from those in ``before``.

    Each day is summed up in its number of rows and two sums of 64-bit hashes, so
    one row per task and day is compared, not the rows themselves.
    """

    def summed(rows: DataFrame) -> DataFrame:
        hashes = [F.sum(F.xxhash64(F.lit(seed), *DOCUMENT_COLUMNS).cast("decimal(38,0)")) for seed in (1, 2)]
        return with_day(rows).groupBy("day").agg(F.struct(F.count(F.lit(1)), *hashes).alias("sum"))

    old = summed(before).withColumnRenamed("sum", "_old")
    days = summed(docs).join(old, "day", "left").select("day", (~F.col("sum").eqNullSafe(F.col("_old"))).alias("changed"))
    # One row per day of the calendar, however many documents there are.
    return with_day(docs).join(F.broadcast(days), "day").select(*DOCUMENT_COLUMNS, "day", "changed")


def write_compacted(docs: DataFrame, folder: str) -> None:
    """Write one row per id into ``folder``, partitioned by UTC day.

    Rows are range-partitioned on (day, id) before the write, so each task
    writes a few day folders instead of one small file per day per task, and
    a day holding a large share of all posts is split over several tasks
    rather than written by one.
    """
    (
        with_day(docs)
        .repartitionByRange("day", "id")
        .write.mode("errorifexists")
        .partitionBy("day")
        .parquet(folder)
    )


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def changed_columns(old: str, new: str) -> Column:
    """Names of the compared columns whose values differ between two structs."""
    names = [
        F.when(_differs(F.col(f"{old}.{c}"), F.col(f"{new}.{c}")), F.lit(c)) for c in COMPARED_COLUMNS
    ]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def merge_changes(before: DataFrame, newest: DataFrame) -> DataFrame:
    """New ids and updated ids, with the columns that changed, for a merge of
    ``newest`` (one resolved version per id) into ``before``.

    Only ids in ``newest`` can change, so the stored rows are first reduced
    to those ids with a semi-join; the comparison then joins two small sides.
    """
    touched = before.join(newest.select("id"), "id", "left_semi")
    b = touched.select("id", F.struct(*COMPARED_COLUMNS).alias("old"))
    a = newest.select("id", F.struct(*COMPARED_COLUMNS).alias("new"))
    joined = a.join(b, "id", "left")
    diff = changed_columns("old", "new")
    return joined.select(
        "id",
        F.when(F.col("old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.when(F.col("old").isNotNull(), diff).alias("changed"),
    ).filter((F.col("change") == "insert") | (F.size("changed") > 0))


def version_changes(messages: DataFrame) -> DataFrame:
    """Ids with several valid versions: how many, and what the last changed vs the first."""
    docs = valid_documents(check_messages(messages), keep=("seq",))
    row = F.struct("seq", *COMPARED_COLUMNS)
    per_id = docs.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(row, "seq").alias("first"),
        F.max_by(row, "seq").alias("last"),
    )
    return per_id.filter(F.col("versions") >= 2).select("id", "versions", changed_columns("first", "last").alias("changed"))
