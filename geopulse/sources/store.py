"""A document store on plain Parquet folders.

Layout under ``root``::

    documents/base/...                       one row per id, from before the messages below
    documents/writer=<w>/batch=<n>/...       valid versions from micro-batch n of writer w
    rejects/writer=<w>/batch=<n>/...         invalid messages of that micro-batch
    batch_counts/writer=<w>/batch=<n>/...    one row of counts per micro-batch

A writer is one stream (one checkpoint); several streams may feed the same
store. Each micro-batch overwrites only its own folders, so a batch replayed
after a failure replaces its earlier attempt instead of adding to it:
together with the stream's checkpoint every message lands exactly once. The current
documents are the latest version per id over ``documents``; compaction
rewrites them into a new folder with one row per id.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.config import DOCUMENT_COLUMNS
from geopulse.operators.ingest import latest_per_key
from geopulse.sources.tables import DOCUMENT_SCHEMA

# Wide enough for a broker's time, partition and offset in one number.
ORDER = T.DecimalType(38, 0)
VERSION_SCHEMA = T.StructType(
    [T.StructField("seq", ORDER), T.StructField("line", T.StringType()), T.StructField("is_base", T.BooleanType()), *DOCUMENT_SCHEMA.fields]
)
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("seq", ORDER),
        T.StructField("value", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)
BASE_ORDER = -(2**63)


def arrival_order(messages: DataFrame) -> Column:
    """A number that grows with the arrival of messages.

    ``seq`` where the topic numbers its messages; else the append time, then the
    partition and the offset, as a broker gives them. A message with neither
    comes right after the base.
    """
    known = F.lit(None).cast(ORDER)
    if "seq" in messages.columns:
        known = F.col("seq").cast(ORDER)
    if {"timestamp", "partition", "offset"} <= set(messages.columns):
        digits = F.concat(
            F.unix_micros("timestamp").cast("string"), F.lpad(F.col("partition").cast("string"), 6, "0"), F.lpad(F.col("offset").cast("string"), 16, "0")
        )
        known = F.coalesce(known, digits.try_cast(ORDER))
    return F.coalesce(known, F.lit(BASE_ORDER + 1).cast(ORDER))


def line_order(messages: DataFrame) -> Column:
    """The payload of messages that share their arrival order with others, else null.

    Only a folder of messages that nobody numbered needs it: there ``seq`` is a
    column without values. Of two such messages of one moment the one that is greater
    by code point counts as the later, so no order of reading changes the outcome.
    """
    if "seq" not in messages.columns:
        return F.lit(None).cast("string")
    return F.when(F.col("seq").isNull(), F.col("value").cast("string"))


def writer_name(checkpoint: str) -> str:
    """A stable name for the stream that owns ``checkpoint``."""
    return hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]


@dataclass(frozen=True)
class DocumentStore:
    root: str

    @property
    def documents_root(self) -> str:
        return f"{self.root}/documents"

    @property
    def rejects_root(self) -> str:
        return f"{self.root}/rejects"

    @property
    def counts_root(self) -> str:
        return f"{self.root}/batch_counts"

    def create(self, spark: SparkSession, base: DataFrame | None = None) -> "DocumentStore":
        """Write the base rows (or an empty base) and empty reject and count tables.

        Without base rows an existing store is opened as it is, so a job can
        be started again with the same command.
        """
        mode = "ignore" if base is None else "errorifexists"
        if base is None:
            base = spark.createDataFrame([], DOCUMENT_SCHEMA)
        base_rows = base.select(F.lit(BASE_ORDER).cast(ORDER).alias("seq"), F.lit(None).cast("string").alias("line"), F.lit(True).alias("is_base"), *DOCUMENT_COLUMNS)
        base_rows.write.mode(mode).parquet(f"{self.documents_root}/base")
        spark.createDataFrame([], REJECT_SCHEMA).write.mode(mode).parquet(f"{self.rejects_root}/base")
        spark.createDataFrame([], COUNT_SCHEMA).write.mode(mode).parquet(f"{self.counts_root}/base")
        return self

    def write_batch(self, writer: str, batch_id: int, versions: DataFrame, rejected: DataFrame, counts: DataFrame) -> None:
        """Replace whatever an earlier attempt of this writer's ``batch_id`` wrote."""
        part = f"writer={writer}/batch={batch_id}"
        versions.withColumn("is_base", F.lit(False)).select(*VERSION_SCHEMA.names).write.mode("overwrite").parquet(f"{self.documents_root}/{part}")
        rejected.select(*REJECT_SCHEMA.names).write.mode("overwrite").parquet(f"{self.rejects_root}/{part}")
        counts.select(*COUNT_SCHEMA.names).write.mode("overwrite").parquet(f"{self.counts_root}/{part}")

    def compact(self, spark: SparkSession, new_root: str) -> "DocumentStore":
        """Write the current documents as the base of a new store at ``new_root``.

        The base is partitioned by the UTC day of ``created_at`` and
        range-partitioned on (day, id) before the write, so a busy day is
        split over several tasks. Reading ``<new_root>/documents/base`` as a
        table discovers the ``day`` partitions, and time filters on it skip
        whole folders. This store is left as it was; readers switch once the
        new one is complete.
        """
        new = DocumentStore(new_root)
        # Rows keep their arrival order: an older message that comes later changes nothing.
        current = self._resolved(spark).select("seq", "line", F.lit(True).alias("is_base"), *DOCUMENT_COLUMNS)
        day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("created_at")) / 86400).cast("int"))
        (
            current.withColumn("day", day)
            .repartitionByRange("day", "id")
            .write.mode("errorifexists")
            .partitionBy("day")
            .parquet(f"{new.documents_root}/base")
        )
        spark.createDataFrame([], REJECT_SCHEMA).write.mode("errorifexists").parquet(f"{new.rejects_root}/base")
        spark.createDataFrame([], COUNT_SCHEMA).write.mode("errorifexists").parquet(f"{new.counts_root}/base")
        return new

    def batch_path(self, writer: str, batch_id: int) -> str:
        return f"{self.counts_root}/writer={writer}/batch={batch_id}"

    @staticmethod
    def _read_all(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)

    def versions(self, spark: SparkSession) -> DataFrame:
        """Every stored version with its arrival order ``seq``."""
        return self._versions(spark, [f"{self.documents_root}/base"], self._folders(spark, f"{self.documents_root}/writer=*"))

    def _versions(self, spark: SparkSession, stored: list[str], arrived: list[str]) -> DataFrame:
        """The base rows in the folders ``stored`` and the later versions in ``arrived``.

        The folders tell which rows are the base. So a query for one kind leaves out the
        other's files, and without later versions there is nothing to join the base with.
        """
        base = self._read(spark, stored).withColumn("is_base", F.lit(True))
        if not arrived:
            return base
        return base.unionByName(self._read(spark, arrived).withColumn("is_base", F.lit(False)))

    def _read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], VERSION_SCHEMA)
        return spark.read.schema(VERSION_SCHEMA).option("recursiveFileLookup", "true").parquet(*folders)

    @staticmethod
    def _folders(spark: SparkSession, pattern: str) -> list[str]:
        path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
        return [status.getPath().toString() for status in found or ()]

    def current(self, spark: SparkSession) -> DataFrame:
        """The current documents: the latest version of each id."""
        return self._resolved(spark).select(*DOCUMENT_COLUMNS)

    def _resolved(self, spark: SparkSession) -> DataFrame:
        """The current documents with their arrival order.

        Base rows (one per id) are passed through unless a later version of
        the id exists; only the versions written since the base was made
        are resolved with a shuffle. In a store that began without documents they
        are all there is.
        """
        every = self.versions(spark)
        base = every.filter("is_base").drop("is_base")
        newest = latest_per_key(every.filter("NOT is_base"), "id", "seq", "line").drop("is_base")
        if not base.select("id").take(1):
            return newest
        arrived = F.struct("seq", "line")
        stored = base.select("id", arrived.alias("_stored"))
        older = newest.select("id", arrived.alias("_arrived")).join(stored, "id").filter("_stored > _arrived")
        newest = newest.join(older.select("id"), "id", "left_anti")
        kept = base.join(newest.select("id"), "id", "left_anti")
        # The versions are read from files, so using them twice re-reads
        # them rather than recomputing anything.
        return kept.unionByName(newest)

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Rejected messages, each once, however often it was replayed."""
        return self._read_all(spark, self.rejects_root, REJECT_SCHEMA).distinct()

    def batch_counts(self, spark: SparkSession) -> DataFrame:
        return self._read_all(spark, self.counts_root, COUNT_SCHEMA)
