"""Saved dashboard queries: their terms, and their counts against the store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.config import DEFAULT_NOW, PRESETS
from geopulse.functions.text import finite_decimal, whitespace_tokens
from geopulse.operators.filters import as_instant, prune_days, ts_lit


def weighted_terms(saved: DataFrame) -> DataFrame:
    """One row per ``term|weight`` token: query_id, pos, term, weight."""
    tokens = saved.select("query_id", F.posexplode(whitespace_tokens(F.col("terms"))).alias("i", "token"))
    bar = F.instr(F.col("token"), "|")
    rest = F.expr("substr(token, instr(token, '|') + 1)")
    return tokens.select(
        "query_id",
        (F.col("i") + 1).cast("int").alias("pos"),
        F.when(bar > 0, F.expr("substr(token, 1, instr(token, '|') - 1)")).otherwise(F.col("token")).alias("term"),
        F.when(bar > 0, finite_decimal(rest)).alias("weight"),
    )


def _preset_tier(preset_col: Column) -> Column:
    """Index of a preset in increasing order of span; null preset means 30d."""
    tier = None
    for i, (name, _, _) in enumerate(PRESETS):
        cond = F.coalesce(preset_col, F.lit("30d")) == name
        tier = F.when(cond, F.lit(i)) if tier is None else tier.when(cond, F.lit(i))
    return tier


def saved_query_counts(saved: DataFrame, docs: DataFrame, now=DEFAULT_NOW, ahead=dt.timedelta(days=1)) -> DataFrame:
    """Documents matched by every active saved query, zero included.

    The presets share the upper bound ``now + ahead``, so their ranges nest.
    Each document gets the tier of the shortest preset that holds it, the
    documents are counted per (country, tier), and from these counts come the
    cumulative ones of each country and of all together. Queries join that
    small table, so both inputs are read once.
    """
    now = as_instant(now)
    ts = F.col("created_at")
    spans = [dt.timedelta(**{unit: amount}) for _, amount, unit in PRESETS]
    tier = None
    for i, span in enumerate(spans):
        cond = ts >= ts_lit(now - span)
        tier = F.when(cond, F.lit(i)) if tier is None else tier.when(cond, F.lit(i))
    longest = max(spans)
    counted = (
        prune_days(docs, now - longest, now + ahead)
        .filter(ts.between(ts_lit(now - longest), ts_lit(now + ahead)))
        .groupBy("country", tier.alias("tier"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Counts for one country and, with ``any``, for all of them, cumulative over tiers.
    named = F.struct(F.lit(False).alias("any"), F.col("country"))
    total = F.struct(F.lit(True).alias("any"), F.lit(None).cast("string").alias("country"))
    counts = (
        counted.select(F.explode(F.array(named, total)).alias("pick"), F.sequence("tier", F.lit(len(PRESETS) - 1)).alias("tiers"), "n")
        .select("pick.*", F.explode("tiers").alias("tier"), "n")
        .groupBy("any", "country", "tier")
        .agg(F.sum("n").alias("n"))
        .filter("any or country is not null")
    )

    listed = F.transform(
        F.array_distinct(F.filter("countries", lambda c: c.isNotNull())), lambda c: F.struct(F.lit(False).alias("any"), c.alias("country"))
    )
    picks = F.when(F.col("countries").isNull(), F.array(total)).otherwise(listed)
    active = saved.filter(F.col("active")).select("query_id", _preset_tier(F.col("preset")).alias("tier"), F.explode_outer(picks).alias("pick"))
    asked = active.select("query_id", "tier", "pick.any", F.coalesce("pick.country", F.lit("")).alias("_country"))
    found = asked.join(counts.withColumn("_country", F.coalesce("country", F.lit(""))), ["any", "_country", "tier"], "left")
    return found.groupBy("query_id").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))
