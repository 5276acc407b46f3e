"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has two columns, ``a`` and ``b``, of one type; loops and repeats are
    harmless. Every round links each node's larger neighbours to its smallest
    neighbour, then each node's smaller neighbours among themselves, until the
    links are stars around the smallest nodes. Minima are taken before the
    shuffle, so a node with very many links costs one row per task. Each round is
    a written table; only its row count and checksum reach the driver.
    """
    current = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        both = current.union(current.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        up = both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(lowest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
        current = written(down.select("x.a", F.col("x.m").alias("b")).filter("a <> b").distinct(), "links")
    # Stars: every node but the centres stands in ``a`` once.
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())
