"""Facets, top-k rankings, per-group statistics and period-over-period counts.

Counts are plain ``groupBy`` aggregations: Spark counts partially in every
task before the shuffle, so a value that holds a third of all rows still
sends one partial count per task, not its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.config import DEFAULT_NOW, PRESETS, TRACKED_TAGS
from geopulse.functions.hashtags import hashtags
from geopulse.functions.timeparse import utc_date
from geopulse.operators.filters import as_instant, prune_days, ts_lit
from geopulse.operators.ranking import ranked_counts


def total_hits(df: DataFrame) -> DataFrame:
    """One row, ``total``: the number of rows (0 for none)."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def value_counts(df: DataFrame, field: str, out: str = "value") -> DataFrame:
    """Rows per non-null value of ``field``, verbatim."""
    return df.filter(F.col(field).isNotNull()).groupBy(F.col(field).alias(out)).agg(F.count(F.lit(1)).alias("n"))


def top_values(df: DataFrame, field: str, k: int | None, out: str = "value", rank: str = "rank") -> DataFrame:
    """Values of ``field`` ranked by count, then by value; ranks up to ``k``."""
    return ranked_counts(value_counts(df, field, out), out, k, name=rank).select(out, "n", rank)


def facet_counts(df: DataFrame, fields: Sequence[str] = ("country",), limit: int | None = 10) -> DataFrame:
    """Top values of each listed field: ``field, value, n, rank``.

    Each field is ranked on its own, so no single task ever sees the values
    of every field together.
    """
    parts = [
        top_values(df, f, limit).select(F.lit(f).alias("field"), "value", "n", "rank") for f in fields
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_values_excluding(df: DataFrame, field: str, exclude: Sequence[str], k: int | None = 200) -> DataFrame:
    """As :func:`top_values` after dropping values equal to one in ``exclude``."""
    kept = df.filter(~F.col(field).isin(list(exclude))) if exclude else df
    return top_values(kept, field, k)


def map_field_stats(df: DataFrame, stats_field: str = "latitude", by: str = "country_code", decimals: int = 0) -> DataFrame:
    """Count, min, max, sum and mean of a numeric field per region, rounded."""
    v = F.col(stats_field)
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(F.col(by).alias("region"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.round(F.min(v), decimals).cast("double").alias("min"),
            F.round(F.max(v), decimals).cast("double").alias("max"),
            F.round(F.sum(v), decimals).cast("double").alias("sum"),
            F.round(F.avg(v), decimals).cast("double").alias("mean"),
        )
    )


def multivalued_facet(df: DataFrame, field: str = "countries") -> DataFrame:
    """Rows per distinct non-null array element, each row counted once per element."""
    elems = df.select(F.explode(F.array_distinct(F.filter(F.col(field), lambda x: x.isNotNull()))).alias("value"))
    counts = elems.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    return ranked_counts(counts, "value", None).select("value", "n", "rank")


def country_daily_counts(df: DataFrame) -> DataFrame:
    """Rows per UTC day and country code."""
    return (
        df.groupBy(utc_date(F.col("created_at")).alias("day"), "country_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def country_name_variants(df: DataFrame) -> DataFrame:
    """Rows per (country_code, country), with the number of names per code."""
    pairs = df.groupBy("country_code", "country").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over aggregated pairs: one row per spelling of a code.
    per_code = Window.partitionBy("country_code")
    return pairs.withColumn("variants", F.count("country").over(per_code))


def place_catalog(df: DataFrame) -> DataFrame:
    """Documents, distinct authors, first and last post time per (city, country_code)."""
    return df.groupBy("city", "country_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("user_name").alias("users"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def approx_distinct_posters(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Rows and an estimate of distinct authors per country code.

    A sketch of at most ``2 ** lg_k`` registers per group starts small and counts few
    authors exactly; the estimate is clamped to [1, n].
    """
    agg = df.filter(F.col("country_code").isNotNull()).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("user_name", F.lit(lg_k))).alias("users")
    )
    return agg.select("country_code", "n", F.least(F.greatest(F.col("users"), F.lit(1)), F.col("n")).cast("long").alias("users"))


def tracked_tag_counts(df: DataFrame, tags: Sequence[str] = TRACKED_TAGS) -> DataFrame:
    """Rows per tracked tag, each row counted once per tag it carries; zeros kept."""
    wanted = [t.lower() for t in tags]
    found = df.select(
        F.explode(F.array_distinct(F.filter(hashtags(F.col("text")), lambda t: t.isin(wanted)))).alias("tag"),
        F.lit(1).alias("w"),
    )
    spark = df.sparkSession
    zeros = spark.createDataFrame([(t, 0) for t in dict.fromkeys(wanted)], "tag string, w int")
    return found.unionByName(zeros).groupBy("tag").agg(F.sum("w").cast("long").alias("n"))


def pct_change(current: Column, previous: Column) -> Column:
    """100 * (current - previous) / previous, half away from zero to 2 places."""
    return F.round(F.try_divide((current - previous) * 100.0, previous.cast("double")), 2)


def _half_open(col: Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    return (col >= ts_lit(lo)) & (col < ts_lit(hi))


def ticker_change(df: DataFrame, now=DEFAULT_NOW, width=dt.timedelta(days=30), ago=dt.timedelta(minutes=5)) -> DataFrame:
    """Rows in ``[now - width, now)`` against the same range moved back by ``ago``."""
    now = as_instant(now)
    ts = F.col("created_at")
    cur = _half_open(ts, now - width, now)
    prev = _half_open(ts, now - width - ago, now - ago)
    scan = prune_days(df, now - width - ago, now).filter((ts >= ts_lit(now - width - ago)) & (ts < ts_lit(now)))
    agg = scan.agg(F.count_if(cur).alias("current"), F.count_if(prev).alias("previous"))
    return agg.select("current", "previous", pct_change(F.col("current"), F.col("previous")).alias("pct_change"))


def country_ticker(df: DataFrame, now=DEFAULT_NOW, width=dt.timedelta(days=30), ago=dt.timedelta(days=1)) -> DataFrame:
    """The ticker per country, for countries with rows in either range."""
    now = as_instant(now)
    ts = F.col("created_at")
    cur = _half_open(ts, now - width, now)
    prev = _half_open(ts, now - width - ago, now - ago)
    lo = min(now - width, now - width - ago)
    scan = prune_days(df, lo, now).filter((ts >= ts_lit(lo)) & (ts < ts_lit(now)) & F.col("country").isNotNull())
    agg = scan.groupBy("country").agg(F.count_if(cur).alias("current"), F.count_if(prev).alias("previous"))
    return agg.filter((F.col("current") > 0) | (F.col("previous") > 0)).select(
        "country", "current", "previous", pct_change(F.col("current"), F.col("previous")).alias("pct_change")
    )


def preset_totals(df: DataFrame, now=DEFAULT_NOW, ahead=dt.timedelta(days=1)) -> DataFrame:
    """Rows in ``[now - preset, now + ahead]`` for every time-picker preset, one scan."""
    now = as_instant(now)
    ts = F.col("created_at")
    longest = max(dt.timedelta(**{u: a}) for _, a, u in PRESETS)
    scan = prune_days(df, now - longest, now + ahead).filter(ts.between(ts_lit(now - longest), ts_lit(now + ahead)))
    aggs = [
        F.count_if(ts >= ts_lit(now - dt.timedelta(**{unit: amount}))).alias(name)
        for name, amount, unit in PRESETS
    ]
    wide = scan.agg(*aggs)
    stack = ", ".join(f"'{name}', `{name}`" for name, _, _ in PRESETS)
    return wide.selectExpr(f"stack({len(PRESETS)}, {stack}) as (preset, n)")


def tag_daily_counts(df: DataFrame, tags: Sequence[str] = TRACKED_TAGS) -> DataFrame:
    """Documents per UTC day and tracked tag, for hashtag trend charts.

    A document counts once per tracked tag it carries; only (day, tag) pairs
    with documents appear.
    """
    wanted = [t.lower() for t in tags]
    found = df.select(
        utc_date(F.col("created_at")).alias("day"),
        F.explode(F.array_distinct(F.filter(hashtags(F.col("text")), lambda t: t.isin(wanted)))).alias("tag"),
    )
    return found.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_pairs(docs: DataFrame) -> DataFrame:
    """``tag_a, tag_b, n, n_a, n_b, jaccard``: hashtags that documents use together, and how closely.

    A tag counts once per document, in any case of letters. ``n_a`` and ``n_b`` count
    the documents with each tag, alone or not.
    """
    tagged = docs.select(F.array_sort(F.array_distinct(hashtags(F.col("text")))).alias("tags"))
    single = tagged.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    first = tagged.select("tags", F.posexplode("tags").alias("i", "tag_a"))
    pairs = first.select("tag_a", F.explode(F.slice("tags", F.col("i") + 2, F.size("tags"))).alias("tag_b"))
    counts = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        counts = counts.join(single.select(F.col("tag").alias(f"tag_{side}"), F.col("n").alias(f"n_{side}")), f"tag_{side}")
    return counts.select("tag_a", "tag_b", "n", "n_a", "n_b", (F.col("n") / (F.col("n_a") + F.col("n_b") - F.col("n"))).alias("jaccard"))
