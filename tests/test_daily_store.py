"""In-place compaction: readers, indexers and stops never notice it. Rows are made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geopulse.operators.store import with_changed
from geopulse.session import new_work_folder
from geopulse.sources.dailystore import DailyStore
from geopulse.sources.tables import DOCUMENT_SCHEMA, stream_folder
from geopulse.streaming.indexing import index_geo_stream

MESSAGES = "seq long, value binary"


def message(seq: int, number: int, day: int, text: str = "x") -> tuple:
    box = {"coordinates": [[[1, 1], [1, 2], [2, 2], [2, 1]]]}
    place = {"full_name": "A", "country_code": "B", "country": "C", "bounding_box": box}
    made = {"id_str": str(number), "created_at": f"Wed Apr {day:02d} 09:40:47 +0000 2024", "text": text, "user": {"screen_name": "u"}, "place": place}
    return seq, bytearray(json.dumps(made).encode())


@pytest.fixture
def store(spark):
    """A store with posts 0 to 9 on the days 1 to 10 of April."""
    at = dt.datetime(2024, 4, 1, 12, tzinfo=dt.timezone.utc)
    rows = [(str(i), "u", at + dt.timedelta(days=i), "old", 1.5, 1.5, "A", "B", "C") for i in range(10)]
    root = new_work_folder(spark, "daily")
    return DailyStore(f"{root}/store").create(spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA))


def index(spark, store, messages: list[tuple]) -> None:
    topic = f"{store.root}-topic"
    spark.createDataFrame(messages, MESSAGES).write.mode("append").parquet(topic)
    index_geo_stream(stream_folder(spark, topic, "seq long, value binary"), store, f"{store.root}-ck", trigger=None, report=None).awaitTermination()


def rows(spark, store) -> Counter:
    return Counter(map(tuple, store.current(spark).collect()))


def files(store, spark) -> dict[str, set[str]]:
    return {day: set(os.listdir(path.removeprefix("file:"))) for day, path in store.snapshot(spark).days.items()}


def test_only_touched_days_are_rewritten(spark, store):
    index(spark, store, [message(1, 0, 1, "new"), message(2, 3, 9), message(3, 50, 20)])
    before, untouched = rows(spark, store), files(store, spark)
    # Post 3 leaves the 4th, which is then empty, for the 9th.
    assert store.compact_days(spark) == ["2024-04-01", "2024-04-04", "2024-04-09", "2024-04-20"]
    assert rows(spark, store) == before and sum(before.values()) == 11
    after = files(store, spark)
    assert "2024-04-04" not in after and {d: after[d] for d in ("2024-04-02", "2024-04-10")} == {d: untouched[d] for d in ("2024-04-02", "2024-04-10")}
    assert store.compact_days(spark) == [] and files(store, spark) == after


def test_rows_are_computed_once_to_be_written_by_day(spark):
    computed = spark.sparkContext.accumulator(0)

    def row(i: int) -> tuple:
        computed.add(1)
        return str(i), "u", dt.datetime(2024, 4, 1 + i % 3), "x", 1.5, 1.5, "A", "B", "C"

    base = spark.createDataFrame(spark.sparkContext.parallelize(range(30), 3).map(row), DOCUMENT_SCHEMA)
    store = DailyStore(f"{new_work_folder(spark, 'daily-once')}/store").create(spark, base)
    assert computed.value == 30 and store.current(spark).count() == 30


def test_a_busy_day_is_written_by_several_tasks(spark):
    day = F.when(F.col("id") % 10 < 8, F.lit("2024-04-01")).otherwise(F.lit("2024-04-02")).cast("timestamp")
    same = {"user_name": F.sha2(F.col("id").cast("string"), 256), "created_at": day, "text": F.lit("x"), "latitude": F.lit(1.5), "longitude": F.lit(1.5)}
    base = spark.range(0, 20_000, 1, 8).withColumns(same | {c: F.lit("A") for c in ("city", "country_code", "country")})
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "200k")
    try:
        store = DailyStore(f"{new_work_folder(spark, 'daily-busy')}/store").create(spark, base.withColumn("id", F.col("id").cast("string")))
    finally:
        spark.conf.set(size, before)
    parts = {day: sum(name.endswith(".parquet") for name in names) for day, names in files(store, spark).items()}
    assert parts["2024-04-01"] > 2 and store.current(spark).count() == 20_000


def test_a_compacted_store_is_read_without_a_shuffle(spark, store):
    index(spark, store, [message(1, 0, 1, "new"), message(2, 77, 5)])
    before = rows(spark, store)
    store.compact_days(spark)
    plan = store.current(spark)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert rows(spark, store) == before


def test_one_row_tells_that_there_is_a_base(spark, store):
    context = spark.sparkContext
    context.setJobGroup("open-store", "")
    try:
        store.current(spark)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("open-store") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) == 1


def test_stored_rows_without_an_id_or_with_a_repeated_one_stay(spark):
    at = dt.datetime(2024, 4, 1, 12, tzinfo=dt.timezone.utc)
    posts = [(i, "u", at, "old", 1.5, 1.5, "A", "B", "C") for i in (None, None, "1", "1", "2")]
    store = DailyStore(f"{new_work_folder(spark, 'daily-odd')}/store").create(spark, spark.createDataFrame(posts, DOCUMENT_SCHEMA))
    index(spark, store, [message(1, 2, 1, "new")])
    expected = {(None, "old"): 2, ("1", "old"): 2, ("2", "new"): 1}
    for _ in range(2):
        assert Counter((r["id"], r["text"]) for r in store.current(spark).collect()) == expected
        store.compact_days(spark)


def test_an_older_version_that_comes_late_changes_nothing(spark, store):
    index(spark, store, [message(10, 0, 2, "newest")])
    store.compact_days(spark)
    index(spark, store, [message(5, 0, 3, "older"), message(6, 1, 2, "next")])
    assert store.compact_days(spark) == ["2024-04-02"]
    assert {r["id"]: r["text"] for r in store.current(spark).filter("id < '3'").collect()} == {"0": "newest", "1": "next", "2": "old"}


def test_a_stopped_compaction_loses_nothing(spark, store, monkeypatch):
    index(spark, store, [message(1, 0, 1, "new"), message(2, 77, 5)])
    before = rows(spark, store)
    with monkeypatch.context() as stopped:
        stopped.setattr(DailyStore, "_write_snapshot", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.compact_days(spark)
    assert rows(spark, store) == before
    index(spark, store, [message(3, 78, 5)])
    assert store.compact_days(spark) == ["2024-04-01", "2024-04-05"]
    assert sum(rows(spark, store).values()) == 12 and DailyStore(store.root).create(spark).compact_days(spark) == []


def test_changed_days(spark, store):
    base = spark.createDataFrame(store.current(spark).collect(), DOCUMENT_SCHEMA)
    index(spark, store, [message(1, 0, 1, "new"), message(2, 3, 9)])
    changed = {r["day"].day for r in with_changed(store.current(spark), base).filter("changed").collect()}
    assert changed == {1, 9}


def test_documents_are_marked_where_they_lie(spark):
    """Marking the days shuffles no documents, so a busy day gathers in no task."""
    at = dt.datetime(2024, 4, 1, 12, tzinfo=dt.timezone.utc)
    posts = [(i, "u", day, "x", 1.5, 1.5, "A", "B", "C") for i, day in (("1", at), ("1", at), (None, at), ("2", at + dt.timedelta(days=1)), ("3", None))]
    before = spark.createDataFrame(posts, DOCUMENT_SCHEMA)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        marked = with_changed(before.filter("id is null or id <> '2'").union(before.filter("id = '2'").withColumn("text", F.lit("y"))), before)
        plan = marked._jdf.queryExecution().executedPlan().toString()
        found = Counter((r["id"], r["changed"]) for r in marked.collect())
    finally:
        spark.conf.set(limit, usual)
    assert found == {("1", False): 2, (None, False): 1, ("2", True): 1}
    assert plan.count("BroadcastHashJoin") == 1


def test_a_store_without_documents(spark):
    store = DailyStore(f"{new_work_folder(spark, 'daily-empty')}/store").create(spark)
    assert store.current(spark).count() == 0 and store.compact_days(spark) == []
    index(spark, store, [message(1, 0, 1)])
    assert store.compact_days(spark) == ["2024-04-01"] and store.current(spark).count() == 1
