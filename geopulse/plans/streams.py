"""Streaming and store-writing jobs.

Each run works in a fresh folder under the cluster's shared checkpoint
folder (``spark.checkpoint.dir``): checkpoints, topics and table versions
are written there and read back as the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geopulse.config import DEFAULT_NOW, DOCUMENT_COLUMNS
from geopulse.operators import store as store_ops
from geopulse.operators.ingest import check_messages, rejects, valid_documents
from geopulse.operators.topic import replay_start_offsets, replayed_messages
from geopulse.session import new_work_folder, use_utc
from geopulse.sources.sinks import publish_topic, read_json_lines, write_json_lines
from geopulse.sources.store import DocumentStore
from geopulse.sources.tables import BASIC_SCHEMA, DOCUMENT_SCHEMA, FEED_SCHEMA, TOPIC_SCHEMA, read_table, read_topic, stream_folder, stream_table
from geopulse.streaming import live
from geopulse.streaming.collect import collect_stream
from geopulse.streaming.indexing import index_basic_stream, index_geo_stream, replay_stream


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def collect_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collector over the landed feed and return the topic it wrote."""
    use_utc(spark)
    work = new_work_folder(spark, "collect")
    feed = stream_table(spark, tables_dir, "feed_lines", FEED_SCHEMA)
    _run_to_end(collect_stream(feed, f"{work}/topic", f"{work}/checkpoint"))
    topic_schema = "value binary, received_at timestamp"
    return spark.read.schema(topic_schema).parquet(f"{work}/topic").select("value", "received_at")


def feed_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole path from the raw feed to the document store; return its documents.

    The collector forwards the landed feed to a topic, and the indexer reads that
    topic as a second stream. Each job has its own checkpoint and can stop and start
    without the other. Of the versions of a post the one received last stands.
    """
    use_utc(spark)
    work = new_work_folder(spark, "feed-to-store")
    feed = stream_table(spark, tables_dir, "feed_lines", FEED_SCHEMA)
    _run_to_end(collect_stream(feed, f"{work}/topic", f"{work}/checkpoints/collect"))
    store = DocumentStore(f"{work}/store").create(spark)
    messages = read_topic(spark, "posts", folder=f"{work}/topic")
    _run_to_end(index_geo_stream(messages, store, f"{work}/checkpoints/index", trigger=None))
    return store.current(spark)


def _topic_stream(spark: SparkSession, tables_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, tables_dir, "topic_messages", TOPIC_SCHEMA, max_files)


def index_geo_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the whole topic as a stream into a new store; return its documents."""
    use_utc(spark)
    work = new_work_folder(spark, "index")
    store = DocumentStore(f"{work}/store").create(spark)
    _run_to_end(index_geo_stream(_topic_stream(spark, tables_dir), store, f"{work}/checkpoint", trigger=None))
    return store.current(spark)


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the topic as a stream and return the per-batch message counts."""
    use_utc(spark)
    work = new_work_folder(spark, "index")
    store = DocumentStore(f"{work}/store").create(spark)
    _run_to_end(index_geo_stream(_topic_stream(spark, tables_dir), store, f"{work}/checkpoint", trigger=None))
    return store.batch_counts(spark)


def index_basic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the topic into basic documents; return every row appended."""
    use_utc(spark)
    work = new_work_folder(spark, "basic")
    folder = f"{work}/basic"
    _run_to_end(index_basic_stream(_topic_stream(spark, tables_dir), folder, f"{work}/checkpoint", trigger=None))
    return spark.read.schema(BASIC_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{folder}/documents")


def _checked_table(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """Validate the topic once into ``<work>/checked`` and read it back.

    Rejects, versions and the upsert all read this table, so each payload
    is parsed once and a lost executor re-reads the table instead of
    re-parsing the topic.
    """
    folder = f"{work}/checked"
    checked = check_messages(read_table(spark, tables_dir, "topic_messages"))
    checked.select("seq", "value", *DOCUMENT_COLUMNS, "error").write.parquet(folder)
    return spark.read.parquet(folder)


def _merged(spark: SparkSession, tables_dir: str, work: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(stored documents, newest version per touched id, checked messages)."""
    checked = _checked_table(spark, tables_dir, work)
    newest = store_ops.newest_versions(valid_documents(checked, keep=("seq",)))
    return read_table(spark, tables_dir, "geo_documents"), newest, checked


def merge_topic_into_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the topic into the stored documents as a new table version.

    The rejected messages are written with their reasons next to it.
    Running the merge again over its output with the same messages gives
    the same table.
    """
    use_utc(spark)
    work = new_work_folder(spark, "merge")
    base, newest, checked = _merged(spark, tables_dir, work)
    rejects(checked).write.parquet(f"{work}/rejects")
    store_ops.upsert(base, newest).write.parquet(f"{work}/store/version=1")
    return spark.read.parquet(f"{work}/store/version=1")


def remove_deleted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the topic into the store, then remove every post that a delete notice names.

    The merged store is version 1, the cleaned one version 2. The notices are read
    from the same table of parsed messages as the documents.
    """
    use_utc(spark)
    work = new_work_folder(spark, "deletions")
    base, newest, checked = _merged(spark, tables_dir, work)
    store_ops.upsert(base, newest).write.parquet(f"{work}/store/version=1")
    merged = spark.read.parquet(f"{work}/store/version=1")
    store_ops.remove_deleted(merged, checked).write.parquet(f"{work}/store/version=2")
    return spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{work}/store/version=2")


def compact_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge, then rewrite one row per id into a new folder partitioned by day."""
    use_utc(spark)
    work = new_work_folder(spark, "compact")
    base, newest, _ = _merged(spark, tables_dir, work)
    folder = f"{work}/compacted"
    store_ops.write_compacted(store_ops.upsert(base, newest), folder)
    return spark.read.parquet(folder)


def merge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the topic into the store changed: inserts and updated columns."""
    use_utc(spark)
    work = new_work_folder(spark, "changes")
    base, newest, _ = _merged(spark, tables_dir, work)
    return store_ops.merge_changes(base, newest)


def document_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document as a JSON line into a new folder; return what was written."""
    use_utc(spark)
    folder = f"{new_work_folder(spark, 'export')}/json"
    write_json_lines(read_table(spark, tables_dir, "geo_documents"), folder)
    return read_json_lines(spark, folder)


def live_panels_exact(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Stream the stored documents and the topic into the live panels; return them.

    While the messages are read, the total is refreshed every 2 seconds and the
    histogram every 15. What arrived after their last refresh is added at the end.
    """
    use_utc(spark)
    work = new_work_folder(spark, "live-panels")
    folder, panels, refresh = f"{work}/seconds", f"{work}/panels", f"{work}/refresh"
    base = stream_table(spark, tables_dir, "geo_documents", DOCUMENT_SCHEMA)
    counts = live.live_panels_stream(_topic_stream(spark, tables_dir), base, folder, f"{work}/checkpoint", trigger=None)
    refreshers = live.panel_refresh_streams(spark, folder, panels, refresh, now)
    _run_to_end(counts)
    for query in refreshers:
        query.stop()
    for query in live.panel_refresh_streams(spark, folder, panels, refresh, now, None, None):
        _run_to_end(query)
    return live.refreshed_panels(spark, panels, now)


def live_histogram_incremental(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, watermark: str = "7 days") -> DataFrame:
    """Run the watermarked incremental histogram over the topic; return its buckets."""
    use_utc(spark)
    work = new_work_folder(spark, "live-hist")
    folder = f"{work}/buckets"
    _run_to_end(live.live_histogram_stream(_topic_stream(spark, tables_dir), folder, f"{work}/checkpoint", now, watermark))
    return live.incremental_counts(spark, folder)


def live_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-country stream over the topic; return the final counts."""
    use_utc(spark)
    work = new_work_folder(spark, "live-country")
    folder = f"{work}/deltas"
    _run_to_end(live.live_country_stream(_topic_stream(spark, tables_dir), folder, f"{work}/checkpoint", trigger=None))
    return live.country_counts(spark, folder)


def live_tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-hashtag stream over the topic; return the final counts."""
    use_utc(spark)
    work = new_work_folder(spark, "live-tags")
    folder = f"{work}/deltas"
    _run_to_end(live.live_tag_stream(_topic_stream(spark, tables_dir), folder, f"{work}/checkpoint", trigger=None))
    return live.tag_counts(spark, folder)


def replay_topic_from_time(spark: SparkSession, tables_dir: str, start_time="2024-04-01T00:00:00Z") -> DataFrame:
    """Replay the topic from each partition's first offset at or after ``start_time``.

    The replayed messages go through the indexer into a new store; they are the result.
    """
    use_utc(spark)
    work = new_work_folder(spark, "replay")
    store = DocumentStore(f"{work}/store").create(spark)
    return replay_into_store(spark, tables_dir, store, work, start_time)


def replay_into_store(spark: SparkSession, tables_dir: str, store: DocumentStore, work: str, start_time) -> DataFrame:
    """Stream the topic again from per-partition start offsets into ``store``.

    The replayed messages are landed in ``work`` and indexed from there, and
    returned with their payload as text. The indexer's upsert keeps the latest
    version per id, so replaying messages it has seen is harmless.
    """
    starts = replay_start_offsets(read_table(spark, tables_dir, "topic_messages"), start_time)
    replayed = replay_stream(_topic_stream(spark, tables_dir), starts)
    landed = f"{work}/replayed"
    _run_to_end(publish_topic(replayed, landed, f"{work}/replay-checkpoint"))
    messages = stream_folder(spark, landed, TOPIC_SCHEMA)
    _run_to_end(index_geo_stream(messages, store, f"{work}/index-checkpoint", trigger=None, report=None, counted=False))
    return replayed_messages(spark.read.schema(TOPIC_SCHEMA).parquet(landed))


def merged_top_countries(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, k: int | None = 200) -> DataFrame:
    """Countries ranked by documents in the last 30 days after merging the topic.

    The whole path: parse and validate every message once, keep the latest
    version of each post over the stored documents, filter the dashboard range
    and rank the country names.
    """
    from geopulse.operators.facets import top_values
    from geopulse.operators.filters import filter_time_range

    use_utc(spark)
    base, newest, _ = _merged(spark, tables_dir, new_work_folder(spark, "merge"))
    return top_values(filter_time_range(store_ops.upsert(base, newest), now), "country", k)
