"""Streams agree with batch runs; replays are harmless."""

from __future__ import annotations

import os
from collections import Counter

from geopulse.plans import streams
from geopulse.session import new_work_folder
from geopulse.sources.store import DocumentStore
from geopulse.sources.tables import read_table
from geopulse.streaming.collect import collect_messages


def test_collector_backfill_equals_stream(spark, data_root):
    folder = os.path.join(data_root, "odd")
    streamed = streams.collect_feed(spark, folder).select("value", "received_at").collect()
    backfill = collect_messages(read_table(spark, folder, "feed_lines")).select("value", "received_at").collect()
    assert Counter(map(tuple, streamed)) == Counter(map(tuple, backfill))


def test_replay_into_an_indexed_store_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    work = new_work_folder(spark, "replay-test")
    store = DocumentStore(f"{work}/store").create(spark)
    from geopulse.streaming.indexing import index_geo_stream
    from geopulse.sources.tables import TOPIC_SCHEMA, stream_table

    q = index_geo_stream(stream_table(spark, folder, "topic_messages", TOPIC_SCHEMA), store, f"{work}/ck1", trigger=None, report=None)
    q.awaitTermination()
    before = Counter(map(tuple, store.current(spark).collect()))
    streams.replay_into_store(spark, folder, store, f"{work}/again", "2024-04-01T00:00:00Z")
    after = Counter(map(tuple, store.current(spark).collect()))
    assert before == after
    replayed = streams.replay_topic_from_time(spark, folder).count()
    assert store.versions(spark).count() > replayed


def test_streams_over_an_empty_topic(spark, tmp_path):


    from geopulse.sources.tables import TOPIC_SCHEMA

    landing = str(tmp_path / "landing")
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{landing}/topic_messages.parquet")
    spark.createDataFrame([], "value string, received_at timestamp").write.parquet(f"{landing}/feed_lines.parquet")
    assert streams.index_basic_documents(spark, landing).count() == 0
    assert streams.index_geo_documents(spark, landing).count() == 0
    from geopulse.plans import reports

    stages = {r["stage"]: r["n"] for r in reports.index_stage_counts(spark, landing).collect()}
    assert stages == {"messages": 0, "valid": 0, "documents": 0}
    assert streams.collect_feed(spark, landing).count() == 0


def test_incremental_histogram_laws(spark, data_root):
    import datetime as dt

    folder = os.path.join(data_root, "sf0.01")
    rows = streams.live_histogram_incremental(spark, folder, watermark="36500 days").collect()
    ids = streams.index_geo_documents(spark, folder).count()
    assert sum(r["n"] for r in rows) == ids
    origin = dt.datetime(2024, 3, 9, 9, 40, 47)
    for r in rows:
        assert (r["bucket_start"] - origin).total_seconds() % (12 * 3600) == 0


def test_flagship_ranks_the_merged_store(spark, data_root):
    from geopulse.operators.facets import top_values
    from geopulse.operators.filters import filter_time_range

    folder = os.path.join(data_root, "sf0.01")
    merged = streams.merge_topic_into_store(spark, folder)
    expected = top_values(filter_time_range(merged), "country", 200).collect()
    got = streams.merged_top_countries(spark, folder).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, expected))
    counts = Counter(r["country"] for r in filter_time_range(merged).collect())
    assert {r["value"]: r["n"] for r in got} == dict(counts)


def test_incremental_histogram_over_an_empty_topic(spark, tmp_path):
    from geopulse.sources.tables import TOPIC_SCHEMA

    landing = str(tmp_path / "landing")
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{landing}/topic_messages.parquet")
    assert streams.live_histogram_incremental(spark, landing).count() == 0
    assert streams.live_country_counts(spark, landing).count() == 0
    from geopulse.sources.tables import DOCUMENT_SCHEMA

    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(f"{landing}/geo_documents.parquet")
    panels = streams.live_panels_exact(spark, landing).collect()
    assert len(panels) == 63 and all(r["n"] == 0 for r in panels)


def test_store_compaction_keeps_the_current_documents(spark, data_root, tmp_path):
    from geopulse.sources.store import DocumentStore
    from geopulse.sources.tables import TOPIC_SCHEMA, stream_table
    from geopulse.streaming.indexing import index_geo_stream

    folder = os.path.join(data_root, "sf0.01")
    store = DocumentStore(str(tmp_path / "store")).create(spark, read_table(spark, folder, "geo_documents"))
    q = index_geo_stream(stream_table(spark, folder, "topic_messages", TOPIC_SCHEMA), store, str(tmp_path / "ck"), trigger=None, report=None)
    q.awaitTermination()
    compacted = store.compact(spark, str(tmp_path / "compacted"))
    assert Counter(map(tuple, compacted.current(spark).collect())) == Counter(map(tuple, store.current(spark).collect()))
    table = spark.read.parquet(f"{compacted.documents_root}/base")
    assert "day" in table.columns
    assert Counter(r["id"] for r in table.collect()) == Counter(r["id"] for r in store.current(spark).collect())


def test_live_tag_counts_follow_the_latest_versions(spark, data_root):
    from . import brute

    folder = os.path.join(data_root, "odd")
    docs = streams.index_geo_documents(spark, folder).collect()
    expected = Counter()
    for d in docs:
        for tag in set(brute.tags(d["text"])) & brute.TRACKED:
            expected[tag] += 1
    got = {r["tag"]: r["n"] for r in streams.live_tag_counts(spark, folder).collect()}
    assert got == dict(expected)
