"""A micro-batch is cached without the payloads of valid messages, and parsed by every core."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from geopulse.sources.tables import TOPIC_SCHEMA, spread
from geopulse.streaming.indexing import index_geo_batch


def _post(number: int, filler: str) -> str:
    """A valid post, made up for this test."""
    corners = [[1.0, 1.0], [1.0, 2.0], [2.0, 2.0], [2.0, 1.0]]
    place = {"full_name": "Lima", "country_code": "PE", "country": "Peru", "bounding_box": {"coordinates": [corners]}}
    post = {"created_at": "Fri Mar 01 00:00:01 +0000 2024", "id_str": str(number), "text": "x", "user": {"screen_name": "u"}}
    return json.dumps(post | {"place": place, "source": filler})


def test_cached_batch_leaves_out_payloads_of_valid_messages(spark):
    draw = random.Random(1)
    rows = [(i, "t", 0, i, None, None, _post(i, draw.randbytes(10_000).hex()).encode()) for i in range(50)]
    rows.append((50, "t", 0, 50, None, None, b"no json"))
    seen = {}

    class Store:
        def write_batch(self, writer, batch_id, versions, rejected, counts):
            seen["versions"] = versions.count()
            seen["rejects"] = [(r["value"], r["error"]) for r in rejected.collect()]
            stored = spark.sparkContext._jsc.sc().getRDDStorageInfo()
            seen["bytes"] = max(info.memSize() + info.diskSize() for info in stored)

    spark.catalog.clearCache()
    index_geo_batch(Store(), "w", report=None)(spark.createDataFrame(rows, TOPIC_SCHEMA), 0)
    assert (seen["versions"], seen["rejects"]) == (50, [("no json", "malformed_json")])
    assert 0 < seen["bytes"] < 200_000


def test_rows_of_one_row_group_are_spread(spark, tmp_path):
    spark.range(20_000).coalesce(1).write.parquet(str(tmp_path / "t"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        table = spark.read.parquet(str(tmp_path / "t"))
        assert table.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        found = spread(table).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) >= spark.sparkContext.defaultParallelism
    assert max(r["count"] for r in found) < 5_000
