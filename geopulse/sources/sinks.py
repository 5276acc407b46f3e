"""Writers: the message topic, document folders, JSON lines and table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions.timeparse import iso_utc


def document_json(docs: DataFrame) -> DataFrame:
    """``id, json``: each document as a JSON object in the store's update form.

    ``created_at`` becomes ``yyyy-MM-ddTHH:mm:ssZ`` in UTC; coordinates stay
    JSON numbers; strings keep their Unicode.
    """
    obj = F.struct(
        "id",
        "user_name",
        iso_utc(F.col("created_at")).alias("created_at"),
        "text",
        "latitude",
        "longitude",
        "city",
        "country_code",
        "country",
    )
    return docs.select("id", F.to_json(obj).alias("json"))


def write_json_lines(docs: DataFrame, folder: str) -> None:
    """Write the JSON objects of :func:`document_json` as text lines."""
    document_json(docs).select(F.col("json").alias("value")).write.mode("errorifexists").text(folder)


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported JSON lines back as ``id, json``."""
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.id").alias("id"), F.col("value").alias("json"))


def publish_topic(
    messages: DataFrame,
    folder: str | None = None,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
):
    """Write topic messages to a file-backed topic folder or to Kafka.

    A streaming frame starts a streaming query with a checkpoint (returned);
    a batch frame is written once. With ``bootstrap_servers`` and ``topic``
    the ``value`` column goes to Kafka (the connector jar must be present).
    """
    to_kafka = bootstrap_servers is not None
    if to_kafka and not topic:
        raise ValueError("a Kafka topic name is needed")
    if messages.isStreaming:
        writer = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
        if to_kafka:
            writer = writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
        else:
            writer = writer.format("parquet").option("path", folder)
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    if to_kafka:
        (
            messages.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
    else:
        messages.write.mode("append").parquet(folder)
    return None


def append_documents(docs: DataFrame, folder: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Append rows to a document folder: a stream through the file sink, or a batch."""
    return publish_topic(docs, folder, checkpoint, trigger)
