"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

An inverted file cuts the vectors into lists around centres. Inside a probed
list the vectors stand rotated, in blocks of columns. After each block a test
decides from the partial distance whether a candidate can still be near enough;
most are abandoned after a few columns. What remains is scored exactly.

Largest inner product becomes smallest distance by one more component that
brings every stored vector to the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import written

# Centres, rotation and probes are fitted on at most so many distinct vectors; all vectors are indexed.
SAMPLE = 16_000
TRIED = 256
# Floors come from so small a share of the vectors, within the sample: a floor that is
# nearly the last true score would make the scan abandon true neighbours.
FLOOR_SHARE = 8
# About so many vectors go into a list, up to the largest number of lists.
LIST_SIZE = 2000
MOST_LISTS = 4096
# Lists are probed until so large a share of the sample's true neighbours lies in them.
COVERED = 0.97
COLUMNS = 16
# Queries scanned together; pairs are followed one by one once so small a share is left.
TILE = 256
SPARSE = 0.05
# Width of the test: larger abandons later and errs more rarely.
SURENESS = 2.1
# Vectors and queries of a list that meet in one task.
BLOCK = 20_000
QUERY_BLOCK = 4_000


@dataclass
class Index:
    """What tasks need to place and search vectors; its size does not depend on their number."""

    length: float
    rotation: np.ndarray
    centres: np.ndarray
    probes: int
    marks: np.ndarray
    homes: np.ndarray

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors brought to one length, rotated."""
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))
        return np.column_stack([vectors, rest]) @ self.rotation

    def asked(self, vectors: np.ndarray) -> np.ndarray:
        return np.column_stack([vectors, np.zeros(len(vectors))]) @ self.rotation

    def lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` nearest lists of each vector, nearest first."""
        far = (self.centres**2).sum(1) - 2 * rotated @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :n]

    def plan(self, queries: np.ndarray, k: int) -> tuple[list[np.ndarray], np.ndarray]:
        """The lists to probe for each query, and a score that ``k`` vectors in them are known to reach.

        More lists than usual are probed where they hold fewer than ``k`` of the marks,
        sampled vectors whose lists are known, so a query always finds ``k``. With fewer
        marks than that every list is probed, without a floor.
        """
        order = self.lists(self.asked(queries), len(self.centres))
        held = np.bincount(self.homes, minlength=len(self.centres))[order].cumsum(1)
        probed = np.minimum(np.maximum(self.probes, (held < k).sum(1) + 1), len(self.centres))
        turn = np.argsort(order, axis=1)[:, self.homes]
        scores = np.where(turn < probed[:, None], queries @ self.marks.T, -np.inf)
        if scores.shape[1] < k:
            return list(order), np.full(len(queries), -np.inf)
        floors = np.partition(scores, -k, axis=1)[:, -k]
        return [lists[:n] for lists, n in zip(order, probed, strict=True)], floors - 1e-9 * (1 + np.abs(floors))


def fit(sample: np.ndarray, length: float, count: int, k: int, seed: int = 5) -> Index:
    """Fit an index for ``count`` vectors on a ``sample`` of distinct ones."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
    marks = sample[: max(k + 1, count // FLOOR_SHARE)]
    index = Index(length, rotation, np.empty((0, sample.shape[1] + 1)), 1, marks, np.empty(0, int))
    points = index.stored(sample)
    lists = int(min(max(1, count // LIST_SIZE), MOST_LISTS, len(sample)))
    centres = points[rng.choice(len(points), lists, replace=False)]
    for _ in range(8):
        nearest = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        filled = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], centres)
    index.centres = centres
    home = index.lists(points, 1)[:, 0]
    index.homes = home[: len(marks)]
    tried = rng.choice(len(sample), min(TRIED, len(sample)), replace=False)
    scores = sample[tried] @ sample.T
    scores[np.arange(len(tried)), tried] = -np.inf
    near = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    order = np.argsort(index.lists(index.asked(sample[tried]), lists), axis=1)
    places = np.take_along_axis(order, home[near], axis=1).ravel()
    index.probes = int(np.quantile(places, COVERED, method="higher")) + 1 if len(places) else lists
    return index


def scan(index: Index, vectors: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, vector positions and exact scores of each query's best ``k``, of those that reach its floor.

    ``floors`` are scores that ``k`` vectors are known to reach. Ties with
    the last place are kept, for the smaller key to win later.
    """
    found = []
    stored, asked = index.stored(vectors).astype(np.float32), index.asked(queries).astype(np.float32)
    limits = ((queries**2).sum(1) + index.length**2 - 2 * floors).astype(np.float32)
    width = stored.shape[1]
    for start in range(0, len(queries), TILE):
        some, limit = asked[start : start + TILE], limits[start : start + TILE]
        partial = np.zeros((len(some), len(vectors)), np.float32)
        pairs = None
        for cut in range(0, width, COLUMNS):
            block, wanted = stored[:, cut : cut + COLUMNS], some[:, cut : cut + COLUMNS]
            seen = min(cut + COLUMNS, width)
            # A random part of a rotated vector holds its share of the distance,
            # give or take; the doubt shrinks to nothing at the last column.
            most = (1 + SURENESS * np.sqrt((1 - seen / width) / seen)) ** 2 * limit * (seen / width) + 1e-4 * index.length**2
            if pairs is None:
                partial += (block**2).sum(1) + (wanted**2).sum(1)[:, None] - 2 * wanted @ block.T
                alive = partial <= most[:, None]
                if seen == width or np.count_nonzero(alive) < SPARSE * alive.size:
                    pairs = np.nonzero(alive)
                    partial = partial[pairs]
            else:
                partial = partial + ((wanted[pairs[0]] - block[pairs[1]]) ** 2).sum(1)
                stay = partial <= most[pairs[0]]
                pairs, partial = (pairs[0][stay], pairs[1][stay]), partial[stay]
        asks = pairs[0] + start
        scores = (vectors[pairs[1]] * queries[asks]).sum(1)
        order = np.lexsort((-scores, asks))
        asks, places, scores = asks[order], pairs[1][order], scores[order]
        first = np.searchsorted(asks, asks)
        last = np.minimum(first + k, np.searchsorted(asks, asks, side="right")) - 1
        keep = scores >= scores[last]
        found.append((asks[keep], places[keep], scores[keep]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: neither null, empty nor zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of each query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Nearest is the largest inner product in double precision; ties go to the
    smaller key. Rows whose vector is not ``usable``, whose key is null, or whose
    vector has another length than most take no part. Rows that repeat a key are
    all candidates for others, never for their own key. Without usable rows the
    result is empty.
    """
    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.filter(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("asks")
    )
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = rows.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    if sizes is None:
        return empty
    rows = rows.filter(F.size("v") == sizes["n"]).withColumn("h", F.xxhash64("v"))
    # Equal vectors are searched once. Of a group no more than the k + 1 smallest
    # keys can be among anyone's k nearest.
    order = Window.partitionBy("h", "v").orderBy("id")
    first = rows.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= k + 1)
    points = first.groupBy("h", "v").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("point", F.col("ids")[0])
    points = written(points, "points")
    asking = written(rows.filter("asks").select("id", "h", "v").join(points.select("h", "v", "point"), ["h", "v"]).select("id", "point"), "queries")
    count, length = points.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()
    sample = points.orderBy("h", "point").limit(SAMPLE).select("v").toPandas()
    index = fit(_matrix(sample["v"]), float(length), count, k)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if len(frame):
                yield frame.assign(list=index.lists(index.stored(_matrix(frame["v"])), 1)[:, 0])

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                frame = whole.iloc[start : start + 1000]
                # One more than asked for, as a query meets itself.
                lists, floors = index.plan(_matrix(frame["v"]), k + 1)
                yield frame.assign(floor=floors, lists=lists)

    stored = points.select("point", "v", "ids").mapInPandas(place, f"point {kind}, v array<double>, ids array<{kind}>, list long")
    asked = points.join(asking.select("point").distinct(), "point").select("point", "v")
    probes = written(asked.mapInPandas(probe, f"point {kind}, v array<double>, floor double, lists array<long>"), "probes")
    stored = written(stored, "lists")
    asked = probes.select("point", "v", "floor", F.explode("lists").alias("list"))

    # Every block of a list meets every block of its queries.
    held = stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("n"))
    wanted = asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("m"))
    grid = held.join(wanted, "list")
    left = (
        stored.join(F.broadcast(grid), "list")
        .withColumn("i", F.pmod(F.xxhash64("point"), "n"))
        .withColumn("j", F.explode(F.sequence(F.lit(0).cast("long"), F.col("m") - 1)))
    )
    right = (
        asked.join(F.broadcast(grid), "list")
        .withColumn("j", F.pmod(F.xxhash64("point"), "m"))
        .withColumn("i", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
    )

    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(vectors) or not len(queries):
            return pd.DataFrame({"point": [], "score": [], "ids": []})
        asks, places, scores = scan(index, _matrix(vectors["v"]), _matrix(queries["v"]), queries["floor"].to_numpy(), k + 1)
        return pd.DataFrame({"point": queries["point"].to_numpy()[asks], "score": scores, "ids": vectors["ids"].to_numpy()[places]})

    by = ["list", "i", "j"]
    hits = left.select(*by, "v", "ids").groupBy(*by).cogroup(right.select(*by, "point", "v", "floor").groupBy(*by))
    hits = hits.applyInPandas(search, f"point {kind}, score double, ids array<{kind}>")
    # A key that several vectors repeat counts with the nearest of them.
    hits = hits.select("point", "score", F.explode("ids").alias("vec_id")).groupBy("point", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("point").orderBy(F.desc("score"), "vec_id")
    hits = hits.withColumn("r", F.row_number().over(best)).filter(F.col("r") <= k + 1)
    ranked = Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    pairs = asking.distinct().join(hits, "point").filter("id <> vec_id").withColumn("rank", F.row_number().over(ranked))
    return pairs.filter(F.col("rank") <= k).select(F.col("id").alias("query_id"), "rank", "vec_id", "score")
