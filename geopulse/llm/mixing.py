"""Mixing sources of documents to target weights, as shuffled output shards.

The sources are cut into blocks of about equal size by a hash of the document.
How many blocks of each source an output shard gets is drawn by a splitting
tree: a node holds exact block counts by source and hands half of its blocks,
picked without replacement, to its left child and the rest to its right one.
The counts of a child therefore follow the multivariate hypergeometric
distribution, and over all leaves every source adds up exactly. Each shard then
takes its number of blocks off the source's permuted list of blocks, so no
two shards share one, and its documents are shuffled inside the shard.

Everything is a DataFrame operation. The number of shards grows with the mix. The
tables of sources and blocks are written before documents are joined with them,
so Spark knows their size and broadcasts them only while they are small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import word_count, written

# Weights are dealt to the sources in their order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
# Words in the mix, as a multiple of the words of all documents.
TOTAL = 1.5
# No document is taken more often than this.
MOST_COPIES = 2
# The mix has at least 2 ** DEPTH shards, and more if they would pass so many words.
DEPTH = 4
WORDS_A_SHARD = 400_000_000
# Every shard has about so many blocks.
BLOCKS_A_SHARD = 64


def _uniform(*keys: Column | str) -> Column:
    """A fixed pseudo-random number in [0, 1) for the values of ``keys``."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def source_targets(
    sizes: DataFrame, source: str = "source", size: str = "size", weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL
) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    The targets share ``total`` times all sizes by weight. A target stops at
    ``MOST_COPIES`` times its source's size and the excess goes to the others by
    weight. At the end the uncapped targets are one multiple of their weights,
    so sorting the sources by size over weight finds it in one pass. A source
    of size 0 gets 0; null is a source of its own, last in order.
    """
    if total > MOST_COPIES:
        raise ValueError(f"a total of {total} needs more than {MOST_COPIES} copies of every document")
    # One row per source meets in one task from here on.
    names = sizes.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    named = names.withColumn("_place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    everyone = Window.partitionBy(F.lit(1))
    by_limit = everyone.orderBy("_limit", "_place")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weighed = named.withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int")))
    level = (
        weighed.withColumn("_limit", MOST_COPIES * F.col("source_size") / F.col("_weight"))
        .withColumn("_full", F.coalesce(F.sum(MOST_COPIES * F.col("source_size")).over(before), F.lit(0)))
        .withColumn("_open", F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        # The multiple if this source and all after it stay below their limits.
        .withColumn("_multiple", (total * F.sum("source_size").over(everyone) - F.col("_full")) / F.col("_open"))
        .withColumn("_first", F.min(F.when(F.col("_multiple") <= F.col("_limit"), F.struct("_limit", "_place", "_multiple"))).over(everyone))
    )
    capped = (MOST_COPIES * F.col("source_size")).cast("double")
    return level.select("source", "source_size", F.least(capped, F.coalesce(F.col("_first._multiple") * F.col("_weight"), capped)).alias("target"))


def _left_counts(seed: int, level: int) -> Column:
    """How many blocks of each source of ``node`` go to its left child.

    Goes through the blocks one by one: a block goes left with the odds of the
    places still free there among the blocks still to come.
    """
    none = F.array().cast("array<bigint>")

    def one_source(state: Column, item: Column) -> Column:
        def one_block(s: Column, i: Column) -> Column:
            goes = _uniform(F.lit(seed), F.lit(level), F.col("shard"), item["source"], i) * s["rest"] < s["free"]
            took = F.when(goes, 1).otherwise(0).cast("long")
            return F.struct((s["free"] - took).alias("free"), (s["rest"] - 1).alias("rest"), (s["took"] + took).alias("took"))

        blocks = F.when(item["n"] > 0, F.sequence(F.lit(1).cast("long"), item["n"])).otherwise(none)
        start = F.struct(state["free"].alias("free"), state["rest"].alias("rest"), F.lit(0).cast("long").alias("took"))
        return F.aggregate(
            blocks,
            start,
            one_block,
            lambda s: F.struct(s["free"].alias("free"), s["rest"].alias("rest"), F.concat(state["left"], F.array(s["took"])).alias("left")),
        )

    held = F.aggregate("node", F.lit(0).cast("long"), lambda a, x: a + x["n"])
    # An odd block goes to either side in turn.
    free = F.floor((held + F.col("shard") % 2) / 2).cast("long")
    return F.aggregate("node", F.struct(free.alias("free"), held.alias("rest"), none.alias("left")), one_source)["left"]


def _child(shard: Column, count) -> Column:
    """A child node; ``count`` gives a source's blocks from its entry and position."""
    return F.struct(shard.alias("shard"), F.transform("node", lambda x, i: F.struct(x["source"].alias("source"), count(x, i).alias("n"))).alias("node"))


def shard_quotas(blocks: DataFrame, depth: int = DEPTH, seed: int = 0) -> DataFrame:
    """Split each source's number of blocks among ``2 ** depth`` shards.

    ``blocks`` has one row per source: ``source`` and ``n``. The result has one row
    per shard and source with ``shard`` and ``quota``. Quotas add up to ``n`` for a
    source; the shards' totals differ by a block or two.
    """
    tree = blocks.agg(F.array_sort(F.collect_list(F.struct("source", F.col("n").cast("long").alias("n")))).alias("node")).select(
        F.lit(0).alias("shard"), "node"
    )
    for level in range(depth):
        # Exploding keeps the drawn counts from being computed once per use.
        split = tree.select("shard", "node", F.explode(F.array(_left_counts(seed, level))).alias("left"))
        left = _child(F.col("shard") * 2, lambda _, i: F.col("left")[i])
        right = _child(F.col("shard") * 2 + 1, lambda x, i: x["n"] - F.col("left")[i])
        tree = split.select(F.explode(F.array(left, right)).alias("child")).select("child.shard", "child.node")
    return tree.select("shard", F.explode("node").alias("_one")).select("shard", "_one.source", F.col("_one.n").alias("quota")).filter("quota > 0")


def _tree_depth(targets: DataFrame) -> int:
    """The depth at which a shard of the mix has at most ``WORDS_A_SHARD`` words on average."""
    words = targets.agg(F.sum("target")).first()[0] or 0
    return max(DEPTH, math.ceil(math.log2(max(1.0, words / WORDS_A_SHARD))))


def _selection(sizes: DataFrame, targets: DataFrame, depth: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Which documents are taken once more than the others of their source, and where blocks go.

    The first result has a row per source: its number of ``blocks``, the ``whole``
    copies of everything, and the rows that get one more: all blocks before
    ``last``, and in that block those up to ``cut`` in hash order and, to fill the gap
    that is left, the smallest others up to ``fill``. The second has the ``shards`` of
    the copies of every block.
    """
    wanted = (2**depth) * BLOCKS_A_SHARD
    everything = Window.partitionBy(F.lit(1))
    sources = targets.select(
        F.col("source").alias("_source"),
        F.greatest(F.lit(1), F.ceil(wanted * F.col("source_size") / F.greatest(F.sum("source_size").over(everything), F.lit(1)))).cast("int").alias("blocks"),
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int").alias("whole"),
        "source_size",
        "target",
    )
    sources = written(sources.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-shares")
    rows = sizes.join(sources, sizes["source"].eqNullSafe(sources["_source"])).select(
        "_source", "size", "_at", F.floor(F.col("_at") * F.col("blocks")).cast("int").alias("_block"), "rest"
    )
    so_far = Window.partitionBy("_source").orderBy("_block")
    last = (
        rows.groupBy("_source", "_block", "rest")
        .agg(F.sum("size").alias("_words"))
        .withColumn("_gap", F.col("rest") - (F.sum("_words").over(so_far) - F.col("_words")))
        .filter((F.col("_gap") > 0) & (F.col("_gap") <= F.col("_words")))
        .select(F.col("_source").alias("_s"), F.col("_block").alias("last"), "_gap")
    )
    last = written(last, "mix-last-blocks")
    one = Window.partitionBy("_source")
    inside = rows.join(last, rows["_source"].eqNullSafe(last["_s"]) & (rows["_block"] == last["last"])).drop("_s")
    cut = (
        inside.withColumn("_sum", F.sum("size").over(one.orderBy("_at")))
        .withColumn("_in", F.col("_sum") <= F.col("_gap"))
        .withColumn("_gap", F.col("_gap") - F.coalesce(F.max(F.when(F.col("_in"), F.col("_sum"))).over(one), F.lit(0)))
        .withColumn("_more", F.sum(F.when(F.col("_in"), 0).otherwise(F.col("size"))).over(one.orderBy("size", "_at")))
        .groupBy(F.col("_source").alias("_s"), "last")
        .agg(
            F.max(F.when(F.col("_in"), F.col("_at"))).alias("cut"),
            F.max(F.when(~F.col("_in") & (F.col("_more") <= F.col("_gap")), F.struct("size", F.col("_at").alias("at")))).alias("fill"),
        )
    )
    chosen = written(sources.join(cut, sources["_source"].eqNullSafe(cut["_s"]), "left").drop("_s"), "mix-sources")

    drawn = chosen.select(
        F.col("_source").alias("source"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        "whole",
        "last",
    ).select(
        "source",
        "block",
        F.explode(
            F.slice(F.array(*map(F.lit, range(MOST_COPIES + 1))), 1, F.col("whole") + F.when(F.col("block") <= F.col("last"), 1).otherwise(0))
        ).alias("copy"),
    )
    quotas = shard_quotas(drawn.groupBy("source").agg(F.count(F.lit(1)).alias("n")), depth, seed)
    places = quotas.select("source", "shard", F.explode(F.sequence(F.lit(1).cast("long"), "quota")).alias("_i")).select(
        F.col("source").alias("_s"), "shard", F.row_number().over(Window.partitionBy("source").orderBy("shard", "_i")).alias("place")
    )
    permuted = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block", "copy"), "block", "copy")
    ranked = drawn.withColumn("_place", F.row_number().over(permuted))
    blocks = (
        ranked.join(places, ranked["source"].eqNullSafe(places["_s"]) & (ranked["_place"] == places["place"]))
        .groupBy("source", "block")
        .agg(F.array_sort(F.collect_list(F.struct("copy", "shard")))["shard"].alias("shards"))
    )
    return chosen, written(blocks, "mix-blocks")


def _plan(
    docs: DataFrame, key: str, source: str, text: str, weights: tuple[float, ...], total: float, depth: int | None, seed: int
) -> tuple[DataFrame, int]:
    """The result of ``plan_mix`` and the depth of its tree."""
    sizes = written(
        docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), _uniform(F.lit(seed), F.col(key)).alias("_at")), "mix-sizes"
    )
    targets = written(source_targets(sizes, weights=weights, total=total), "mix-targets")
    depth = _tree_depth(targets) if depth is None else depth
    chosen, blocks = _selection(sizes, targets, depth, seed)
    added = ("size", "source_size", "target", "taken", "shards")
    # A document travels as one column, so its columns may have any names.
    rows = docs.select(
        F.struct("*").alias("_doc"), F.col(source).alias("_from"), word_count(F.col(text)).alias("_size"), _uniform(F.lit(seed), F.col(key)).alias("_at")
    )
    rows = rows.join(chosen, rows["_from"].eqNullSafe(chosen["_source"])).withColumn("_block", F.floor(F.col("_at") * F.col("blocks")).cast("int"))
    blocks = blocks.select(F.col("source").alias("_s"), F.col("block").alias("_b"), F.col("shards").alias("_shards"))
    rows = rows.join(blocks, rows["_from"].eqNullSafe(blocks["_s"]) & (rows["_block"] == blocks["_b"]), "left")
    more = (F.col("_block") < F.col("last")) | (
        (F.col("_block") == F.col("last")) & (F.coalesce(F.col("_at") <= F.col("cut"), F.lit(False)) | (F.struct(F.col("_size").alias("size"), F.col("_at").alias("at")) <= F.col("fill")))
    )
    copies = F.col("whole") + F.when(more, 1).otherwise(0)
    planned = rows.select(
        *(F.col("_doc")[c].alias(c) for c in docs.columns if c not in added),
        F.col("_size").alias("size"),
        "source_size",
        "target",
        (F.col("_size") * copies).alias("taken"),
        F.coalesce(F.slice("_shards", F.lit(1), copies), F.array().cast("array<int>")).alias("shards"),
    )
    return planned, depth


def plan_mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    total: float = TOTAL,
    depth: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with what the mix takes of each row.

    Adds ``size`` (words), ``source_size``, ``target`` (words the source should
    give), ``taken`` (words taken, repeats counted) and ``shards`` (the output shard
    of each copy; empty when the row is not taken). Existing columns of these
    names are replaced. Documents are taken whole. Null texts have size 0. The
    choice depends on the keys and ``seed`` only, so a rerun agrees; rows that
    share key, source and size are taken alike. There are ``2 ** depth`` shards; without
    ``depth`` their number follows from the size of the mix.
    """
    return _plan(docs, key, source, text, weights, total, depth, seed)[0]


def mix(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    total: float = TOTAL,
    depth: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its ``shard``.

    Every shard is a partition of its own, in shuffled order. Takes the options of
    ``plan_mix`` and keeps the columns of ``docs``.
    """
    whole = docs.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(source).alias("_origin"), F.col(text).alias("_text"))
    planned, depth = _plan(whole, "_key", "_origin", "_text", weights, total, depth, seed)
    copies = planned.select("_row", "_key", F.posexplode("shards").alias("_copy", "_shard"))
    shuffled = copies.repartitionById(2**depth, F.col("_shard")).sortWithinPartitions(F.xxhash64(F.lit(seed), F.col("_key"), "_copy"))
    return shuffled.select(*(F.col("_row")[c].alias(c) for c in docs.columns if c != "shard"), F.col("_shard").alias("shard"))
