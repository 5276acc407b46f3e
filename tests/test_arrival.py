"""Arrival order, folder tables, strict parsing and numbering, on rows made up for these tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from geopulse.operators import feed
from geopulse.operators.ingest import basic_documents, check_messages
from geopulse.operators.ranking import with_position
from geopulse.plans import panels, streams
from geopulse.session import new_work_folder
from geopulse.sources.store import DocumentStore
from geopulse.sources.tables import FEED_SCHEMA, TOPIC_SCHEMA, stream_folder, stream_table
from geopulse.streaming.collect import collect_stream
from geopulse.streaming.indexing import index_geo_stream


def post(text: str = "hi", created: str = "Wed Apr 03 09:40:47 +0000 2024", corner: object = 1.0) -> str:
    box = {"coordinates": [[[corner, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0]]]}
    place = {"full_name": "A", "country_code": "B", "country": "C", "bounding_box": box}
    return json.dumps({"id_str": "1", "created_at": created, "text": text, "user": {"screen_name": "u"}, "place": place})


def index(spark, rows, columns, store, work) -> None:
    folder = f"{work}/topic"
    frame = spark.createDataFrame(rows, columns)
    frame.write.parquet(folder)
    index_geo_stream(stream_folder(spark, folder, frame.schema), store, f"{work}/checkpoint", trigger=None, report=None).awaitTermination()


def texts(spark, store) -> list[str]:
    return [r["text"] for r in store.current(spark).collect()]


KAFKA = "value binary, partition int, offset long, timestamp timestamp"


def test_broker_columns_give_the_order_and_compaction_keeps_it(spark):
    import datetime as dt

    work = new_work_folder(spark, "arrival")
    store = DocumentStore(f"{work}/store").create(spark)
    at = dt.datetime(2024, 4, 4)
    rows = [(bytearray(post("new").encode()), 0, 11, at), (bytearray(post("old").encode()), 0, 9, at)]
    index(spark, rows, KAFKA, store, f"{work}/1")
    assert texts(spark, store) == ["new"]
    compacted = store.compact(spark, f"{work}/compacted")
    index(spark, [(bytearray(post("older").encode()), 3, 99, at - dt.timedelta(hours=1))], KAFKA, compacted, f"{work}/2")
    assert texts(spark, compacted) == ["new"]
    index(spark, [(bytearray(post("newest").encode()), 0, 12, at)], KAFKA, compacted, f"{work}/3")
    assert texts(spark, compacted) == ["newest"]
    assert texts(spark, DocumentStore(f"{work}/compacted").create(spark)) == ["newest"]


def test_a_store_that_began_empty_reads_its_versions_once(spark):
    work = new_work_folder(spark, "began-empty")
    store = DocumentStore(f"{work}/store").create(spark)
    assert texts(spark, store) == []
    index(spark, [(1, bytearray(post("old").encode())), (2, bytearray(post("new").encode()))], "seq long, value binary", store, work)
    plan = store.current(spark)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert texts(spark, store) == ["new"] and store.versions(spark).count() == 2


def test_collected_topic_is_indexed_whole(spark, data_root):
    work = new_work_folder(spark, "collect-index")
    lines = stream_table(spark, os.path.join(data_root, "sf0.001"), "feed_lines", FEED_SCHEMA)
    collect_stream(lines, f"{work}/topic", f"{work}/ck1").awaitTermination()
    store = DocumentStore(f"{work}/store").create(spark)
    index_geo_stream(stream_folder(spark, f"{work}/topic", TOPIC_SCHEMA), store, f"{work}/ck2", trigger=None, report=None).awaitTermination()
    checked = check_messages(spark.read.parquet(f"{work}/topic").withColumn("seq", F.lit(1)))
    valid = checked.filter("error IS NULL").select("id").distinct().count()
    assert store.current(spark).count() == valid > 0


@pytest.mark.parametrize("job", ["collect_feed", "index_basic_documents", "index_geo_documents"])
def test_folder_tables_stream_like_files(spark, data_root, tmp_path, job):
    source = os.path.join(data_root, "sf0.001")
    for name in ("feed_lines", "topic_messages"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = getattr(streams, job)(spark, source)
    got = getattr(streams, job)(spark, str(tmp_path))
    assert got.count() == expected.count() > 0 and got.exceptAll(expected).count() == 0
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "absent", TOPIC_SCHEMA)


GOOD = post()


@pytest.mark.parametrize(
    ("payload", "reason"),
    [
        (GOOD, None),
        (f" {GOOD}\n", None),
        (GOOD.replace('"id_str"', "'id_str'"), "malformed_json"),
        (f"{GOOD} tail", "malformed_json"),
        (GOOD * 2, "malformed_json"),
        (f"{GOOD},{GOOD}", "malformed_json"),
        (GOOD.replace('"hi"', "NaN"), "malformed_json"),
        (post(corner="NaN"), "malformed_json"),
        ("[]", "malformed_json"),
        ("", "malformed_json"),
        (post(created="Wed Apr 03 09:40:47 +0000 2024\n"), "bad_created_at"),
        (post(created="Wed Apr 03 09:40:47 +0000 2024 "), "bad_created_at"),
        (post(created="Wed Apr 03 09:40:47 +0000 2024\u0085"), "bad_created_at"),
    ],
)
def test_messages_are_parsed_strictly(spark, payload, reason):
    rows = spark.createDataFrame([(1, bytearray(payload.encode()))], "seq long, value binary")
    assert [r["error"] for r in check_messages(rows).collect()] == [reason]
    if reason == "malformed_json" and "NaN" not in payload:
        assert basic_documents(rows).count() == 0


@pytest.mark.parametrize(("place", "kept"), [('{"a": 1}', 1), ('"{\\"a\\": 1}"', 0), ("{}", 0), ("null", 0), ("[1]", 0)])
def test_place_must_be_an_object(spark, place, kept):
    line = '{"id_str": "1", "lang": "en", "text": "#covid", "place": %s}' % place
    assert feed.accept_lines(spark.createDataFrame([(line,)], "value string")).count() == kept


def test_wide_rows_are_numbered_in_order(spark):
    rows = spark.range(50_000).select("id", F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 20).alias("more"))
    rows = with_position(rows, [F.col("key").asc(), F.col("id").asc()], partitions=16).orderBy("pos").select("pos", "key").collect()
    assert [r["pos"] for r in rows] == list(range(1, 50_001))
    assert all(a["key"] <= b["key"] for a, b in zip(rows, rows[1:]))


def test_filters_narrow_every_panel(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    plain = {tuple(r) for r in panels.dashboard_snapshot(spark, folder).collect()}
    assert {tuple(r) for r in panels.filtered_dashboard(spark, folder, value_filters=[("country", ["India"], False)]).collect()} == plain
    none = {(r["panel"], r["value"]) for r in panels.filtered_dashboard(spark, folder, value_filters=[("country", [], True)]).collect()}
    assert none == {("total", 0.0), ("ticker_current", 0.0), ("ticker_previous", 0.0), ("ticker_pct", None), ("histogram", 0.0)}
    one = panels.filtered_dashboard(spark, folder, value_filters=[("country", ["India"], True)])
    assert [r["key"] for r in one.filter("panel = 'tag_cloud'").collect()] == ["India"]


def test_an_empty_shift_is_no_shift(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    counts = [panels.filter_rounded_range(spark, folder, lo=lo).count() for lo in ({}, {"days": 0})]
    assert counts[0] == counts[1]
