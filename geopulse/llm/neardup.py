"""Near-duplicate documents by word shingles.

Tensored banding finds the candidates: a table key combines one key of a first
collection with one of a second, so a hundred tables cost the minhash values of
twenty keys. Documents that meet in a table, directly or through others, form a
family. A family too large for one task is first split by the rarest shingles of
its members, so that a passage that very many documents share holds none together.
Inside a family the full shingle sets are compared, so every link that is
reported is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm import shingles
from geopulse.llm.common import written
from geopulse.llm.components import connected_components

# Documents are linked when 100 * intersection >= PERCENT * union.
PERCENT = 75
# A family with more shingles than this in total is split by rare shingles. What is
# still larger is compared in blocks, two at a time.
BLOCK_SHINGLES = 2_000_000
SKETCHED_AT_ONCE = 500


def _set_id(values: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(values.tobytes())


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_shingles``, ``set_id`` and the two key collections of every document.

    Documents with the same shingles share ``set_id``; a document without words has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SKETCHED_AT_ONCE):
                part = batch.slice(start, SKETCHED_AT_ONCE)
                sets = [shingles.shingles(t) for t in part.column(1).to_pylist()]
                filled = [s for s in sets if len(s)]
                keys = iter(shingles.sketch(filled).view(np.int64) if filled else ())
                rows = [next(keys) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([_set_id(s) if len(s) else None for s in sets], pa.binary()),
                        pa.array([None if r is None else r[: shingles.SIDE] for r in rows], pa.list_(pa.int64())),
                        pa.array([None if r is None else r[shingles.SIDE :] for r in rows], pa.list_(pa.int64())),
                    ],
                    names=["_key", "n_shingles", "set_id", "first", "second"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"_key {kind}, n_shingles long, set_id binary, first array<long>, second array<long>")


def _in_company(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` another node has too, with the smallest such node as ``lead``."""
    shared = rows.groupBy(key).agg(F.min("node").alias("lead"), F.max("node").alias("_last")).filter("lead <> _last").drop("_last")
    return rows.join(shared, key)


def families(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets that meet others in a table.

    ``sets`` has ``node``, ``first`` and ``second``. Only nodes that share a key
    of the first collection are looked up by pairs.
    """
    half = sets.select("node", F.posexplode("first").alias("i", "one")).select("node", F.xxhash64("i", "one").alias("_half"))
    halves = _in_company(half, "_half").groupBy("node").agg(F.collect_list("_half").alias("_halves"))
    pairs = sets.select("node", "second").join(halves, "node").select("node", F.explode("_halves").alias("_half"), "second")
    tables = pairs.select("node", "_half", F.posexplode("second").alias("j", "other")).select("node", F.xxhash64("_half", "j", "other").alias("_table"))
    return connected_components(_in_company(tables, "_table").select(F.col("node").alias("a"), F.col("lead").alias("b")))


def linked_groups(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each non-empty set, the position of the first set that it reaches by links.

    Walks from linked set to linked set and compares each only with those not
    reached yet, so a dense group takes few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(ids, np.cumsum(sizes)[:-1])
    present = np.zeros(ids.max() + 1, bool)
    root = np.full(len(sets), -1)
    left = np.arange(len(sets))
    flat, starts = ids, np.cumsum(sizes) - sizes
    packed = left
    for seed in range(len(sets)):
        if root[seed] >= 0:
            continue
        root[seed] = seed
        queue = [seed]
        while queue:
            one = queue.pop()
            left = packed[root[packed] < 0]
            if not len(left):
                break
            if 2 * len(left) <= len(packed):
                packed = left
                flat = np.concatenate([parts[i] for i in packed])
                starts = np.cumsum(sizes[packed]) - sizes[packed]
            present[parts[one]] = True
            common = np.add.reduceat(present[flat], starts, dtype=np.int64)
            present[parts[one]] = False
            union = sizes[one] + sizes[packed] - common
            near = packed[(100 * common >= percent * union) & (root[packed] < 0)]
            root[near] = seed
            queue += near.tolist()
    return root


def _member_texts(docs: DataFrame, members: DataFrame, key: str, text: str) -> DataFrame:
    """``members`` with their ``_text``. Rows that repeat a key may bring other texts, too."""
    # Members grow with the corpus, so they are never broadcast.
    return docs.select(F.col(key).alias("node"), F.col(text).alias("_text")).join(members.hint("merge"), "node")


def _shingle_rows(texts: DataFrame) -> DataFrame:
    """One row per member and shingle: ``node``, ``component``, ``set_id``, ``n_shingles``, ``shingle``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SKETCHED_AT_ONCE):
                part = batch.slice(start, SKETCHED_AT_ONCE)
                sets = [shingles.shingles(t) for t in part.column(4).to_pylist()]
                # A text of another row with the same key has other shingles than the member.
                own = [s.view(np.int64) if _set_id(s) == i.as_py() else None for s, i in zip(sets, part.column(2), strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(own, pa.list_(pa.int64()))], names=[*part.schema.names[:4], "_shingles"])

    columns = ["node", "component", "set_id", "n_shingles"]
    kinds = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in columns)
    return texts.select(*columns, "_text").mapInArrow(run, f"{kinds}, _shingles array<long>").select(*columns, F.explode("_shingles").alias("shingle"))


def split_large_families(docs: DataFrame, members: DataFrame, key: str, text: str) -> DataFrame:
    """``members`` with every family above ``BLOCK_SHINGLES`` split, and no link cut.

    Linked sets share at least ``PERCENT`` of the shingles of either. So if each set's
    shingles are sorted alike, its first ones, one more than it may lack, hold one of
    the other's first ones. Sorted from rare to common in the family, these are a
    document's own words and not the template around them. Members that share
    none with another are linked with nothing and are left out.
    """
    large = members.groupBy("component").agg(F.sum("n_shingles").alias("_total")).filter(F.col("_total") > BLOCK_SHINGLES).select("component")
    large = written(large, "large-families")
    if large.isEmpty():
        return members
    inside = members.join(large, "component", "left_semi")
    rows = written(_shingle_rows(_member_texts(docs, inside, key, text)), "family-shingles")
    times = rows.groupBy("component", "shingle").agg(F.count(F.lit(1)).alias("_times")).filter("_times > 1")
    place = F.dense_rank().over(Window.partitionBy("set_id").orderBy(F.coalesce("_times", F.lit(1)), "shingle"))
    needed = F.ceil(F.col("n_shingles") * PERCENT / 100)
    first = rows.join(times, ["component", "shingle"], "left").withColumn("_place", place)
    first = first.filter((F.col("_place") <= F.col("n_shingles") - needed + 1) & F.col("_times").isNotNull())
    shared = _in_company(first.select("node", F.struct("component", "shingle").alias("_rare")), "_rare")
    parts = connected_components(shared.select(F.col("node").alias("a"), F.col("lead").alias("b")))
    split = inside.drop("component").join(parts, "node").select(members.columns)
    return written(members.join(large, "component", "left_anti").select(members.columns).union(split), "split-families")


def exact_links(docs: DataFrame, members: DataFrame, key: str, text: str) -> DataFrame:
    """Links ``a``, ``b`` that join exactly the members of a family whose sets are similar enough.

    ``members`` has ``node``, ``set_id``, ``n_shingles`` and ``component``. A family
    that is too large for one task is cut into blocks, and every two blocks meet.
    """
    blocks = F.ceil(F.col("_total") / BLOCK_SHINGLES).cast("int")
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("_total")).select("component", blocks.alias("_blocks"))
    mine = F.pmod(F.xxhash64("set_id"), F.col("_blocks")).cast("int")
    pairs = (
        members.join(totals, "component")
        .withColumn("_mine", mine)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .select("node", "set_id", "component", F.least("_mine", "_other").alias("_i"), F.greatest("_mine", "_other").alias("_j"))
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        found = {}
        for node, expected, content in zip(frame["node"], frame["set_id"], frame["_text"], strict=True):
            values = shingles.shingles(content)
            if _set_id(values) == expected:
                found[expected] = node, values
        nodes = np.array([node for node, _ in found.values()], dtype=frame["node"].dtype)
        root = linked_groups([values for _, values in found.values()]) if found else np.empty(0, int)
        return pd.DataFrame({"a": nodes, "b": nodes[root]})[root != np.arange(len(root))]

    kind = members.schema["node"].dataType.simpleString()
    return _member_texts(docs, pairs, key, text).groupBy("component", "_i", "_j").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's near-duplicate group: ``key``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest key reachable over links, the document
    itself included; the document with that key is ``kept``. A text without words
    is linked with nothing. Rows with a null key are returned, kept, with a
    null component. Other columns of ``docs`` are not read.
    """
    rows = written(sketches(docs, key, text), "sketches")
    sets = rows.filter(F.col("set_id").isNotNull() & F.col("_key").isNotNull()).groupBy("set_id").agg(F.min("_key").alias("node"))
    sets = written(sets, "sets")
    keyed = rows.withColumnRenamed("_key", "node").join(sets, ["node", "set_id"]).dropDuplicates(["set_id"])
    members = written(keyed.join(families(keyed), "node").select("node", "set_id", "n_shingles", "component"), "families")
    members = split_large_families(docs, members, key, text)
    groups = connected_components(exact_links(docs, members, key, text))
    roots = sets.join(groups, "node", "left").select("set_id", F.coalesce("component", "node").alias("_root"))
    component = F.when(F.col("set_id").isNull(), F.col("_key")).otherwise(F.col("_root"))
    return rows.join(roots, "set_id", "left").select(
        F.col("_key").alias(key), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("_key"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one with the smallest key."""
    # Written, so that Spark knows its size and shuffles the texts only if it must.
    gone = written(near_duplicates(docs, key, text).filter(~F.col("kept")).select(key).distinct(), "near-copies")
    return docs.join(gone, key, "left_anti").select(docs.columns)
