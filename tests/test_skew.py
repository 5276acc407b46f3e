"""A key that holds a third of all rows must not land in one task."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from geopulse.operators.ingest import latest_per_key
from geopulse.operators.ranking import with_position
from geopulse.operators.store import write_compacted
from geopulse.sources.tables import DOCUMENT_SCHEMA


def skewed(spark, n=3000):
    # A third of the rows share one key; the rest are spread out.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"),
        F.col("id"),
    )


def test_positions_split_a_hot_key_across_partitions(spark):
    df = skewed(spark)
    out = with_position(df, [F.col("key").asc(), F.col("id").asc()], partitions=8)
    sizes = [r["c"] for r in out.groupBy(F.spark_partition_id().alias("p")).agg(F.count("*").alias("c")).collect()]
    assert max(sizes) < 2 * (3000 / 8)
    assert sorted(r["pos"] for r in out.collect()) == list(range(1, 3001))


def test_latest_version_limits_each_key_before_the_shuffle(spark):
    df = skewed(spark).withColumnRenamed("id", "seq").withColumnRenamed("key", "id")
    latest = latest_per_key(df, "id", "seq")
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert latest.filter(F.col("id") == "hot").first()["seq"] == 2997


def test_compaction_splits_a_busy_day(spark, tmp_path):
    day = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    rows = [
        (str(i), "u", day + dt.timedelta(seconds=i), "t", 0.0, 0.0, "c", "cc", "x") for i in range(2000)
    ] + [(f"o{i}", "u", day + dt.timedelta(days=1 + i % 5), "t", 0.0, 0.0, "c", "cc", "x") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(4)
    # At this size adaptive execution would merge every shuffle partition
    # into one; at scale partitions stay near the advisory size.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = str(tmp_path / "compacted")
        write_compacted(docs, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    busy = [f for f in os.listdir(os.path.join(out, "day=2024-03-05")) if f.endswith(".parquet")]
    assert len(busy) > 1
    assert spark.read.parquet(out).count() == 2200
