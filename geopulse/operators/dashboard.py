"""All dashboard panels from one scan and one aggregation.

The panels share a query context: one fixed ``now`` and the range
``[now - 30 days, now + 1 day]``. The ticker looks at other ranges, so the
scan covers the union of both and flags each row per range. A single
grouping-sets aggregation then counts per country, per country code, per
12-hour bucket and overall. That small result is written, and each panel reads
its slice of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.config import DEFAULT_NOW
from geopulse.functions.timeparse import iso_utc
from geopulse.operators.facets import pct_change
from geopulse.operators.filters import as_instant, prune_days, ts_lit, value_filter
from geopulse.session import new_work_folder
from geopulse.operators.histograms import TWELVE_HOURS, bucket_count, bucket_index, bucket_start

PANEL_LIMITS = {"country_filter": 10, "map": 200, "tag_cloud": 200}
TICKER_AGO = dt.timedelta(minutes=5)


def dashboard_snapshot(df: DataFrame, now=DEFAULT_NOW, filters: Sequence[tuple[str, Sequence[str], bool]] = ()) -> DataFrame:
    """Rows ``panel, key, value`` for the total, the country filter, the
    histogram, the map, the tag cloud and the ticker.

    Every active filter (field, values, active) narrows all panels alike.
    """
    for field, values, active in filters:
        if active:
            df = df.filter(value_filter(field, values))
    now = as_instant(now)
    lo, hi = now - dt.timedelta(days=30), now + dt.timedelta(days=1)
    ts = F.col("created_at")
    in_r = ts.between(ts_lit(lo), ts_lit(hi))
    cur = (ts >= ts_lit(lo)) & (ts < ts_lit(now))
    prev = (ts >= ts_lit(lo - TICKER_AGO)) & (ts < ts_lit(now - TICKER_AGO))
    in_bucket = (ts >= ts_lit(lo)) & (ts < ts_lit(hi))

    scan = prune_days(df, lo - TICKER_AGO, hi).filter(ts.between(ts_lit(lo - TICKER_AGO), ts_lit(hi))).select(
        "country",
        "country_code",
        F.when(in_bucket, bucket_index(ts, lo, TWELVE_HOURS)).alias("k"),
        in_r.alias("in_r"),
        cur.alias("cur"),
        prev.alias("prev"),
    )
    # Grouping sets over an empty input emit no rows at all, not even for the
    # empty set. One neutral row (all keys null, all flags false) guarantees
    # the overall group exists without changing any count.
    neutral = df.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("country_code"),
        F.lit(None).cast("long").alias("k"),
        F.lit(False).alias("in_r"),
        F.lit(False).alias("cur"),
        F.lit(False).alias("prev"),
    )
    agg = scan.unionByName(neutral).groupingSets([["country"], ["country_code"], ["k"], []], "country", "country_code", "k").agg(
        F.count_if("in_r").alias("n"),
        F.count_if("cur").alias("cur"),
        F.count_if("prev").alias("prev"),
        F.grouping_id().alias("gid"),
    )
    folder = f"{new_work_folder(df.sparkSession, 'dashboard')}/counts"
    agg.write.parquet(folder)
    agg = df.sparkSession.read.schema(agg.schema).parquet(folder)
    # grouping_id bits follow (country, country_code, k): 1 marks a column
    # that is not grouped.
    by_country = agg.filter((F.col("gid") == 3) & F.col("country").isNotNull() & (F.col("n") > 0))
    by_code = agg.filter((F.col("gid") == 5) & F.col("country_code").isNotNull() & (F.col("n") > 0))
    by_bucket = agg.filter((F.col("gid") == 6) & F.col("k").isNotNull())
    overall = agg.filter(F.col("gid") == 7)

    def top(rows: DataFrame, key: str, panel: str) -> DataFrame:
        best = rows.orderBy(F.col("n").desc(), F.col(key).asc()).limit(PANEL_LIMITS[panel])
        return best.select(F.lit(panel).alias("panel"), F.col(key).alias("key"), F.col("n").cast("double").alias("value"))

    nb = bucket_count(lo, hi, TWELVE_HOURS)
    zeros = df.sparkSession.range(nb).select(F.col("id").alias("k"), F.lit(0).cast("long").alias("n"))
    hist = (
        by_bucket.select("k", "n")
        .unionByName(zeros)
        .groupBy("k")
        .agg(F.sum("n").alias("n"))
        .select(
            F.lit("histogram").alias("panel"),
            iso_utc(bucket_start(F.col("k"), lo, TWELVE_HOURS)).alias("key"),
            F.col("n").cast("double").alias("value"),
        )
    )
    totals = overall.select(
        F.inline(
            F.array(
                F.struct(F.lit("total").alias("panel"), F.col("n").cast("double").alias("value")),
                F.struct(F.lit("ticker_current").alias("panel"), F.col("cur").cast("double").alias("value")),
                F.struct(F.lit("ticker_previous").alias("panel"), F.col("prev").cast("double").alias("value")),
                F.struct(F.lit("ticker_pct").alias("panel"), pct_change(F.col("cur"), F.col("prev")).alias("value")),
            )
        )
    ).select("panel", F.lit(None).cast("string").alias("key"), "value")
    return (
        totals.unionByName(top(by_country, "country", "country_filter"))
        .unionByName(hist)
        .unionByName(top(by_code, "country_code", "map"))
        .unionByName(top(by_country, "country", "tag_cloud"))
    )
