"""From the feed to the store through a topic: stops, orders of reading and ties change nothing."""

from __future__ import annotations

import datetime as dt
import json
import random
import time

import pytest

from geopulse.session import new_work_folder
from geopulse.sources.store import DocumentStore
from geopulse.sources.tables import FEED_SCHEMA, read_topic, stream_folder
from geopulse.streaming.collect import collect_stream
from geopulse.streaming.indexing import index_geo_stream

from . import brute

MOMENT = dt.datetime(2024, 4, 3, 10, 0, 0, 250, tzinfo=dt.timezone.utc)


def post(number: int, text: str, **changes) -> str:
    box = {"coordinates": [[[1, 1], [1, 2], [2, 2], [2, 1]]]}
    place = {"full_name": "A", "country_code": "B", "country": "C", "bounding_box": box}
    made = {"id_str": str(number), "created_at": "Wed Apr 03 09:40:47 +0000 2024", "lang": "en", "text": text, "user": {"screen_name": "u"}, "place": place}
    return json.dumps(made | changes, ensure_ascii=False)


@pytest.fixture(scope="module")
def lines() -> list[tuple]:
    """Made-up feed lines: versions, ties in time, resent and rejected lines, notices and junk."""
    rng = random.Random(5)
    rows = [(post(i % 25, f"#covid {rng.choice('aé\U0001f600zＡ')} {i}"), MOMENT + dt.timedelta(microseconds=rng.randrange(4))) for i in range(150)]
    rows += [(post(i, "#covid bad", created_at="yesterday"), MOMENT + dt.timedelta(days=1)) for i in range(5)]
    rows += [(post(i, "#covid", lang="fr"), MOMENT + dt.timedelta(days=1)) for i in range(5)]
    rows += [(None, MOMENT), ("", MOMENT), ('{"delete": {"status": {"id_str": "3"}}}', MOMENT), *rows[:20]]
    rng.shuffle(rows)
    return rows


def expected(lines: list[tuple]) -> dict[str, str]:
    best: dict = {}
    for line, received in lines:
        found = json.loads(line) if line else {}
        if found.get("lang") == "en" and brute.has_tracked(found["text"]) and brute.check(line.encode())[0]:
            best[found["id_str"]] = max(best.get(found["id_str"], (received, b"", "")), (received, line.encode(), found["text"]))
    return {key: text for key, (_, _, text) in best.items()}


def run(spark, lines: list[tuple], files: int, stop_early: bool) -> DocumentStore:
    """Land the lines file by file and start each job again for some of them."""
    work = new_work_folder(spark, "feed-path")
    store = DocumentStore(f"{work}/store").create(spark)
    rounds = 2 if stop_early else 1
    for n in range(files):
        spark.createDataFrame(lines[n::files], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        if n % 2 and n + 1 < files:
            continue
        for last in range(rounds):
            feed = stream_folder(spark, f"{work}/feed", FEED_SCHEMA, 1)
            collector = collect_stream(feed, f"{work}/topic", f"{work}/ck1", trigger=None if last + 1 == rounds else "0 seconds")
            finish(collector, last + 1 == rounds)
        for last in range(rounds):
            messages = read_topic(spark, "posts", folder=f"{work}/topic")
            indexer = index_geo_stream(messages, store, f"{work}/ck2", trigger=None if last + 1 == rounds else "0 seconds", report=None)
            finish(indexer, last + 1 == rounds)
    return store


def finish(query, to_the_end: bool) -> None:
    if not to_the_end:
        time.sleep(0.7)  # wherever the job is by then
        query.stop()
    query.awaitTermination()


@pytest.mark.parametrize(("files", "stop_early", "seed"), [(1, False, 0), (4, False, 1), (3, True, 2)])
def test_the_last_received_version_stands(spark, lines, files, stop_early, seed):
    shuffled = random.Random(seed).sample(lines, len(lines))
    store = run(spark, shuffled, files, stop_early)
    assert {r["id"]: r["text"] for r in store.current(spark).collect()} == expected(lines)
    assert [r["error"] for r in store.rejects(spark).collect()] == ["bad_created_at"] * 5
    counts = store.batch_counts(spark).groupBy().sum("messages", "accepted", "rejected").first()
    tracked = sum(1 for line, _ in lines if line and "#covid" in line and '"en"' in line)
    assert tuple(counts) == (tracked, tracked - 5, 5)


def test_ties_outlast_compaction(spark, lines):
    work = new_work_folder(spark, "feed-ties")
    store = DocumentStore(f"{work}/store").create(spark)
    for name, text in (("1", "#covid m"), ("2", "#covid a"), ("3", "#covid z")):
        spark.createDataFrame([(post(1, text), MOMENT)], FEED_SCHEMA).write.parquet(f"{work}/{name}/feed")
        collect_stream(stream_folder(spark, f"{work}/{name}/feed", FEED_SCHEMA), f"{work}/{name}/topic", f"{work}/{name}/ck1").awaitTermination()
        messages = read_topic(spark, "posts", folder=f"{work}/{name}/topic")
        index_geo_stream(messages, store, f"{work}/{name}/ck2", trigger=None, report=None).awaitTermination()
        assert [r["text"] for r in store.current(spark).collect()] == ["#covid z" if name == "3" else "#covid m"]
        store = store.compact(spark, f"{work}/{name}/compacted")


def test_a_topic_has_the_columns_of_a_broker(spark, lines):
    work = new_work_folder(spark, "feed-topic")
    spark.createDataFrame(lines, FEED_SCHEMA).write.parquet(f"{work}/feed")
    collect_stream(stream_folder(spark, f"{work}/feed", FEED_SCHEMA), f"{work}/topic", f"{work}/ck").awaitTermination()
    topic = spark.read.parquet(f"{work}/topic")
    kinds = dict(topic.dtypes)
    assert {"key": "binary", "value": "binary", "topic": "string", "partition": "int", "offset": "bigint", "timestamp": "timestamp"}.items() <= kinds.items()
    assert topic.filter("topic is null or partition is null or offset is null or timestamp is null").count() == 0
