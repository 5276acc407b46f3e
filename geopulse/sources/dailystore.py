"""A document store that is compacted in place, day by day, while it is in use.

To the folders of :class:`~geopulse.sources.store.DocumentStore` it adds::

    documents/days/<n>/day=<date>/...   rows of the days that compaction n wrote
    snapshots/<n>/...                   what the store consists of since compaction n

A snapshot names the folder of every day and, for each stream that writes to the store,
the last micro-batch that is already in those folders. Readers take the newest
finished snapshot and the micro-batches after it, so a compaction takes effect when
its snapshot is complete, all at once. One that is stopped before leaves folders that
nobody reads, and the next does its work. Indexers need not know: they go on
writing micro-batches. Folders are never changed or removed, which keeps readers of an
older snapshot safe.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.config import DOCUMENT_COLUMNS
from geopulse.functions.timeparse import utc_date
from geopulse.operators.ingest import latest_per_key
from geopulse.session import new_work_folder
from geopulse.sources.store import BASE_ORDER, COUNT_SCHEMA, ORDER, REJECT_SCHEMA, VERSION_SCHEMA, DocumentStore

SNAPSHOT_SCHEMA = "kind string, name string, value string"


@dataclass
class Snapshot:
    """The folder of each day, and the last micro-batch of each writer that is in them."""

    number: int
    days: dict[str, str] = field(default_factory=dict)
    folded: dict[str, int] = field(default_factory=dict)


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and were written to the end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().getParent().toString() for status in found or ()]


def _named(folder: str, level: int = 1) -> str:
    """The value in a folder's name, or in that of a folder above: ``b`` of ``a=b``."""
    return folder.split("/")[-level].split("=")[-1]


@dataclass(frozen=True)
class DailyStore(DocumentStore):
    """Documents in one folder per UTC day of ``created_at``, and the micro-batches since."""

    def create(self, spark: SparkSession, base: DataFrame | None = None) -> DailyStore:
        """Write the base documents by day; a store that exists is opened as it is."""
        if _finished(spark, f"{self.root}/snapshots/*"):
            if base is not None:
                raise ValueError(f"there is a store at {self.root}")
            return self
        days = []
        if base is not None:
            first = {"seq": F.lit(BASE_ORDER).cast(ORDER), "line": F.lit(None).cast("string"), "is_base": F.lit(True)}
            days = self._write_days(base.select(*DOCUMENT_COLUMNS).withColumns(first), 0)
        for schema, folder in ((REJECT_SCHEMA, self.rejects_root), (COUNT_SCHEMA, self.counts_root)):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/base")
        self._write_snapshot(spark, Snapshot(0, {_named(day): day for day in days}))
        return self

    def snapshot(self, spark: SparkSession) -> Snapshot:
        """The newest finished snapshot."""
        newest = max(_finished(spark, f"{self.root}/snapshots/*"), key=lambda folder: int(_named(folder)))
        found = Snapshot(int(_named(newest)))
        for kind, name, value in spark.read.schema(SNAPSHOT_SCHEMA).parquet(newest).collect():
            if kind == "day":
                found.days[name] = value
            else:
                found.folded[name] = int(value)
        return found

    def versions(self, spark: SparkSession) -> DataFrame:
        """The rows of all days and every version that came after them."""
        snapshot = self.snapshot(spark)
        return self._versions(spark, list(snapshot.days.values()), self._waiting(spark, snapshot))

    def compact_days(self, spark: SparkSession) -> list[str]:
        """Fold the micro-batches written since the last compaction into their days; returns the days rewritten.

        A day is touched if a new version belongs to it or replaces a row of it. The
        folders of all other days stay as they are. Without new versions nothing is
        written. One compaction runs at a time.
        """
        snapshot = self.snapshot(spark)
        waiting = self._waiting(spark, snapshot)
        if not waiting:
            return []
        arrived = F.struct("seq", "line")
        newest = latest_per_key(self._read(spark, waiting), "id", "seq", "line").withColumns({"day": utc_date(F.col("created_at")), "_arrived": arrived})
        stored = self._read(spark, list(snapshot.days.values())).select("id", arrived.alias("_stored"), utc_date(F.col("created_at")).alias("_old_day"))
        folder = f"{new_work_folder(spark, 'compaction')}/incoming"
        newest.join(stored, "id", "left").filter("_stored is null or _stored < _arrived").drop("_stored", "_arrived").write.parquet(folder)
        incoming = spark.read.parquet(folder)
        # At most one row per day of the calendar.
        days = incoming.select(F.explode(F.array("day", "_old_day")).alias("day")).filter("day is not null").distinct()
        touched = sorted(str(row["day"]) for row in days.collect())

        number = max(int(_named(path)) for path in self._folders(spark, f"{self.documents_root}/days/*") + self._folders(spark, f"{self.root}/snapshots/*")) + 1
        kept = self._read(spark, [snapshot.days[day] for day in touched if day in snapshot.days]).join(incoming.select("id"), "id", "left_anti")
        rows = kept.unionByName(incoming.select(*VERSION_SCHEMA.names)).withColumn("is_base", F.lit(True))
        written = {_named(path): path for path in self._write_days(rows, number)} if touched else {}
        rest = {day: path for day, path in snapshot.days.items() if day not in touched}
        folded = dict(snapshot.folded)
        for path in waiting:
            writer = _named(path, 2)
            folded[writer] = max(folded.get(writer, -1), int(_named(path)))
        self._write_snapshot(spark, Snapshot(number, rest | written, folded))
        return touched

    def _waiting(self, spark: SparkSession, snapshot: Snapshot) -> list[str]:
        """Finished micro-batches that are in no day folder yet. A writer's batches follow each other in order."""
        batches = _finished(spark, f"{self.documents_root}/writer=*/batch=*")
        return [path for path in batches if int(_named(path)) > snapshot.folded.get(_named(path, 2), -1)]

    def _write_days(self, rows: DataFrame, number: int) -> list[str]:
        """Write ``rows`` by day and return the folders; a busy day is split over several tasks.

        Adaptive execution splits and merges the days by their measured size. Ranges would
        need a sample first, for which the rows would be computed a second time.
        """
        folder = f"{self.documents_root}/days/{number}"
        by_day = rows.select(*VERSION_SCHEMA.names).withColumn("day", utc_date(F.col("created_at"))).hint("rebalance", "day")
        by_day.write.partitionBy("day").parquet(folder)
        return self._folders(rows.sparkSession, f"{folder}/day=*")

    def _write_snapshot(self, spark: SparkSession, snapshot: Snapshot) -> None:
        rows = [("day", day, path) for day, path in snapshot.days.items()] + [("writer", name, str(last)) for name, last in snapshot.folded.items()]
        spark.createDataFrame(rows, SNAPSHOT_SCHEMA).coalesce(1).write.parquet(f"{self.root}/snapshots/{snapshot.number}")
