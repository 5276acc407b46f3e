"""Streaming indexers: topic messages into geo documents or basic documents.

Both run as micro-batches (every 20 seconds by default) through
``foreachBatch``: each batch is validated once, cached, and written to its
own folders. The checkpoint records which input files each batch covered,
so a restarted job replays an unfinished batch with the same id and the
same input, and its overwrite replaces the earlier attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopulse.config import DOCUMENT_COLUMNS, INDEX_TRIGGER
from geopulse.operators.ingest import basic_documents, check_messages, rejects, valid_documents
from geopulse.sources.store import DocumentStore, arrival_order, line_order, writer_name
from geopulse.sources.tables import spread

Reporter = Callable[[int, int, int, int], None]


def print_batch(batch_id: int, messages: int, accepted: int, rejected: int) -> None:
    """Print one line per micro-batch; failed records count too."""
    print(f"batch {batch_id}: {messages} messages, {accepted} accepted, {rejected} rejected", flush=True)


def _trigger(trigger: str | None) -> dict:
    return {"availableNow": True} if trigger is None else {"processingTime": trigger}


def index_geo_batch(store: DocumentStore, writer: str, report: Reporter | None = print_batch, counted: bool = True):
    """The ``foreachBatch`` body of the geo indexer for one writer (stream).

    A replay is not ``counted``: its messages were counted when they first came.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        # Cache only what the batch writes: the document columns, the reason
        # and, for rejects alone, the payload, which is most of a message. A batch
        # with few splits is spread first, so parsing uses every core.
        ordered = spread(batch).withColumns({"line": line_order(batch), "seq": arrival_order(batch)})
        payload = F.when(F.col("error").isNotNull(), F.col("value")).alias("value")
        checked = check_messages(ordered).select("seq", "line", payload, *DOCUMENT_COLUMNS, "error").persist()
        try:
            counts = checked.agg(
                F.lit(batch_id).cast("long").alias("batch_id"),
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("error").isNull()).alias("accepted"),
                F.count_if(F.col("error").isNotNull()).alias("rejected"),
            )
            if not counted:
                counts = counts.limit(0)
            store.write_batch(writer, batch_id, valid_documents(checked, keep=("seq", "line")), rejects(checked), counts)
            if report is not None:
                row = batch.sparkSession.read.parquet(store.batch_path(writer, batch_id)).first()
                if row is not None:
                    report(batch_id, row["messages"], row["accepted"], row["rejected"])
        finally:
            checked.unpersist()

    return run


def index_geo_stream(
    messages: DataFrame,
    store: DocumentStore,
    checkpoint: str,
    trigger: str | None = INDEX_TRIGGER,
    report: Reporter | None = print_batch,
    name: str | None = None,
    counted: bool = True,
) -> StreamingQuery:
    """Start the geo indexer: validate, route rejects, upsert by id.

    ``trigger=None`` processes everything available and stops (backfill and
    tests); otherwise a micro-batch runs every ``trigger``.
    """
    writer = (
        messages.writeStream.foreachBatch(index_geo_batch(store, writer_name(checkpoint), report, counted))
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def index_basic_stream(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    lat: float | None = None,
    lng: float | None = None,
    trigger: str | None = INDEX_TRIGGER,
    report: Reporter | None = print_batch,
) -> StreamingQuery:
    """Start the basic indexer: every message with an id becomes a basic document."""
    kwargs = {k: v for k, v in (("lat", lat), ("lng", lng)) if v is not None}
    writer = writer_name(checkpoint)
    spark = messages.sparkSession
    empty = basic_documents(spark.createDataFrame([], messages.schema), **kwargs)
    empty.write.mode("ignore").parquet(f"{folder}/documents/base")

    def run(batch: DataFrame, batch_id: int) -> None:
        docs = basic_documents(batch, **kwargs)
        part = f"writer={writer}/batch={batch_id}"
        docs.write.mode("overwrite").parquet(f"{folder}/documents/{part}")
        counts = batch.agg(F.lit(batch_id).cast("long").alias("batch_id"), F.count(F.lit(1)).alias("messages"))
        counts.write.mode("overwrite").parquet(f"{folder}/batch_counts/{part}")
        if report is not None:
            session = batch.sparkSession
            row = session.read.parquet(f"{folder}/batch_counts/{part}").first()
            written = session.read.parquet(f"{folder}/documents/{part}").count()
            report(batch_id, row["messages"], written, row["messages"] - written)

    return (
        messages.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(trigger))
        .start()
    )


def replay_stream(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Messages of a topic stream from each partition's start offset on.

    ``start_offsets`` (``partition, start_offset``) is a static table with one
    row per topic partition; the stream-static join broadcasts it. Partitions
    without a start offset yield nothing. With Kafka, the source's
    ``startingTimestamp`` option does the same at the broker.
    """
    starts = F.broadcast(start_offsets)
    return messages.join(starts, "partition").filter(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def replay_kafka(spark, bootstrap_servers: str, topic: str, start_time_ms: int) -> DataFrame:
    """A Kafka stream starting, in every partition, at the first offset whose
    timestamp is at or after ``start_time_ms``."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingTimestamp", str(start_time_ms))
        .load()
    )
