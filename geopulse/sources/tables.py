"""Read the landed tables, as batches or as file-backed streams.

Each table is one Parquet file or folder ``<tables_dir>/<name>.parquet``.
A stream over a table watches ``tables_dir`` for files of that name, so new
files landed under the same name are picked up as later micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from geopulse.config import BATCH_BYTES

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)


BASIC_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of a landed table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry JSON payloads: parsing them is the costly step.
PAYLOAD_TABLES = ("topic_messages", "feed_lines")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table.

    Payload tables are spread over all task slots when the files offer few
    splits for the cluster's slots, so the JSON parsing uses every core.
    A large landing already yields far more splits and is read as is.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in PAYLOAD_TABLES:
        df = spread(df)
    return df


# An input with fewer splits per task slot may leave most slots without rows.
SPLITS_A_SLOT = 4


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition of an input with few splits, to at least the default parallelism.

    The number of splits does not tell how the rows lie in them: a Parquet file is
    read by whole row groups, so of the splits of one file often a single one has rows.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < SPLITS_A_SLOT * slots:
        return df.repartition(max(slots, splits))
    return df


def _bounded_reader(spark: SparkSession, schema: T.StructType, max_files: int | None) -> DataStreamReader:
    """A file stream reader whose micro-batches hold ``max_files`` files, else about ``BATCH_BYTES``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        return reader.option("maxFilesPerTrigger", str(max_files))
    return reader.option("maxBytesPerTrigger", str(BATCH_BYTES))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """File-backed stream over the table ``<tables_dir>/<name>.parquet``.

    A table that is a folder of part files is watched itself. A table that is
    one file has no folder of its own, so the stream watches ``tables_dir`` and
    keeps only files of the table's name. The schema is fixed up front, as a
    stream cannot infer it. An absent table is an error.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(table_path(tables_dir, name))
    if files.getFileStatus(path).isDirectory():
        return stream_folder(spark, table_path(tables_dir, name), schema, max_files_per_trigger)
    reader = _bounded_reader(spark, schema, max_files_per_trigger)
    return reader.option("pathGlobFilter", f"{name}.parquet").option("recursiveFileLookup", "false").parquet(tables_dir)


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """File-backed stream over every Parquet file landed in ``folder``."""
    return _bounded_reader(spark, schema, max_files_per_trigger).parquet(folder)


def read_post_feed(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Feed lines landed as JSON-lines text files: one row per line, ``value, received_at``.

    A line was received when its file was finished. Unlike the time of reading, this
    stays the same when a job is restarted or its batches are cut elsewhere.
    """
    lines = (spark.readStream if streaming else spark.read).text(path)
    return lines.select("value", F.col("_metadata.file_modification_time").alias("received_at"))


def read_topic(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    starting: str = "latest",
    schema: T.StructType = TOPIC_SCHEMA,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the message topic.

    With ``bootstrap_servers`` this is Spark's Kafka source (the connector jar
    must be on the classpath); ``min_partitions`` splits topic partitions into
    more Spark tasks when the topic has fewer partitions than the cluster has
    cores, so parsing is not limited by the partition count. With ``folder``
    it is a file-backed topic: Parquet files with the Kafka source's columns
    plus a ``seq`` arrival number. A file stream has no "latest" offset and
    reads every file on its first run.
    """
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
        )
        if min_partitions:
            reader = reader.option("minPartitions", str(min_partitions))
        return reader.load()
    if folder is None:
        raise ValueError("give bootstrap_servers or a topic folder")
    return stream_folder(spark, folder, schema)
