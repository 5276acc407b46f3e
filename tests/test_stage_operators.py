"""Stage operators on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from geopulse.operators import feed, ingest

from .test_rules import messages, post


def feed_of(spark, payloads):
    return spark.createDataFrame([(p, dt.datetime(2024, 4, 1)) for p in payloads], "value string, received_at timestamp")


def test_feed_stage_filters(spark):
    rows = feed_of(spark, [post(), post(lang="es"), post(text="no tags"), post(place={}), "junk", ""])
    assert feed.track_hashtags(rows).count() == 3
    assert feed.filter_language(rows).count() == 3
    assert feed.filter_geotagged(rows).count() == 3
    assert feed.accept_lines(rows).count() == 1


def test_route_rejects_and_projection(spark):
    checked = ingest.check_messages(messages(spark, [post(), post(place=None), "{"]))
    docs, bad = ingest.route_rejects(checked)
    assert docs.count() == 1 and bad.count() == 2
    assert ingest.geo_documents(checked).columns == list(ingest.DOCUMENT_COLUMNS)


def test_normalize_and_centroid(spark):
    df = spark.createDataFrame(
        [("Wed Apr 22 09:40:47 +0200 2020", [[[0.0, 0.0], [0.0, 2.0], [4.0, 2.0], [4.0, 0.0]]]), ("bad", None)],
        "created_at string, coordinates array<array<array<double>>>",
    )
    rows = ingest.bbox_centroid(ingest.normalize_created_at(df)).orderBy("created_at_iso").collect()
    got = {r["created_at_iso"]: (r["longitude"], r["latitude"]) for r in rows}
    assert got["2020-04-22T07:40:47Z"] == (2.0, 1.0)
    assert None in got


def test_validate_documents(spark):
    good = ("1", "u", dt.datetime(2024, 1, 1), "t", 1.0, 2.0, "c", "cc", "x")
    df = spark.createDataFrame(
        [good, (None,) + good[1:], good[:4] + ("north",) + good[5:]],
        "id string, user_name string, created_at timestamp, text string, latitude string, longitude double, "
        "city string, country_code string, country string",
    )
    errors = sorted((r["error"] or "") for r in ingest.validate_documents(df).collect())
    assert errors == ["", "bad_type:latitude", "missing:id"]
    with pytest.raises(ValueError):
        ingest.validate_documents(df.withColumn("extra", df["id"]))
    assert ingest.validate_documents(df.withColumn("extra", df["id"]), ignored=("extra",)).count() == 3


def test_post_time_parser_on_its_own(spark):
    from pyspark.sql import functions as F

    from geopulse.functions.timeparse import parse_post_time

    df = spark.createDataFrame(
        [("Mon Feb 29 23:59:59 -0100 2024",), ("Tue Feb 29 23:59:59 +0000 2023",), (None,)], "s string"
    )
    got = [r["t"] for r in df.select(parse_post_time(F.col("s")).alias("t")).collect()]
    assert got[0].replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 3, 1, 0, 59, 59, tzinfo=dt.timezone.utc)
    assert got[1:] == [None, None]


def test_feed_text_files_and_document_appends(spark, tmp_path):
    from geopulse.sources.sinks import append_documents
    from geopulse.sources.tables import read_post_feed

    lines = tmp_path / "feed.jsonl"
    # Two made-up feed lines and a blank keep-alive line.
    lines.write_text(post() + "\n\n" + post(lang="es") + "\n")
    df = read_post_feed(spark, str(lines))
    assert df.count() == 3
    from pyspark.sql import functions as F

    kept = feed.accept_lines(df.withColumn("received_at", F.lit(dt.datetime(2024, 4, 1))))
    assert kept.count() == 1
    out = str(tmp_path / "docs")
    append_documents(ingest.basic_documents(messages(spark, [post()]).select("value")), out)
    append_documents(ingest.basic_documents(messages(spark, [post(text="again")]).select("value")), out)
    assert spark.read.parquet(out).count() == 2


def test_deep_pages_equal_shallow_ones(spark, data_root, monkeypatch):
    from geopulse.operators import ordering

    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "geo_documents.parquet"))
    pages = [(10, 0), (7, docs.count() // 2), (5, docs.count() - 2), (5, docs.count() + 5)]
    shallow = [ordering.page_documents(docs, *page).orderBy("pos").collect() for page in pages]
    monkeypatch.setattr(ordering, "SHALLOW_ROWS", 0)
    assert [ordering.page_documents(docs, *page).orderBy("pos").collect() for page in pages] == shallow
    assert [len(page) for page in shallow] == [10, 7, 2, 0]
