"""The command line lists every job and runs one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from geopulse.__main__ import jobs, main
from geopulse.operators.feed import accept_lines
from geopulse.operators.ingest import check_messages
from geopulse.sources.store import DocumentStore


def test_every_plan_job_is_listed():
    names = set(jobs())
    for expected in ("total_hits", "dashboard_snapshot", "index_geo_documents", "area_post_counts", "weighted_terms"):
        assert expected in names


def test_run_writes_a_result(spark, data_root, tmp_path):
    out = str(tmp_path / "hits")
    assert main(["run", "total_hits", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
    assert main(["run", "no_such_job", os.path.join(data_root, "sf0.001")]) == 2


def test_streams_carry_on_with_the_same_command(spark, data_root, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_lines.parquet")).select("value")
    kept = [r["value"] for r in lines.filter("value is not null and value not like '%\\n%'").collect()]
    collect = ["collect", str(feed), "--topic", str(tmp_path / "topic"), "--checkpoint", str(tmp_path / "ck1"), "--once"]
    index = ["index", str(tmp_path / "topic"), "--store", str(tmp_path / "store"), "--checkpoint", str(tmp_path / "ck2"), "--once"]
    found = []
    for name, part in (("a", kept[::2]), ("b", kept[1::2])):
        (feed / name).write_text("\n".join(part), encoding="utf-8")
        assert main(collect) == 0
        assert main(index) == 0
        found.append(DocumentStore(str(tmp_path / "store")).current(spark).count())
    accepted = accept_lines(lines).filter("value not like '%\\n%'")
    messages = accepted.select(F.col("value").cast("binary").alias("value"), F.lit(0).alias("seq"))
    expected = check_messages(messages).filter("error is null").select("id").distinct().count()
    assert 0 < found[0] < found[1] == expected
