"""Reports over the message topic: stages, rejects, repeats, lags and partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions.geometry import box_of_ring
from geopulse.functions.timeparse import utc_date
from geopulse.operators.filters import ts_lit
from geopulse.operators.ingest import (
    check_messages,
    check_posts,
    computed_once,
    latest_per_key,
    parse_posts,
    payload_text,
    rejects,
    one_object,
    the_object,
)

# Arrival-lag classes: name, lower bound (included) and upper bound
# (excluded) in seconds; None leaves that side open.
LAG_CLASSES = (
    ("negative", None, 0),
    ("under_1m", 0, 60),
    ("under_1h", 60, 3600),
    ("under_1d", 3600, 86400),
    ("day_or_more", 86400, None),
)


def index_stage_counts(messages: DataFrame) -> DataFrame:
    """Messages at each indexing stage: all, valid, rejected per reason, documents.

    One aggregation per reason (at most a dozen groups) carries both the
    message count and the distinct ids, so the topic is parsed once; the
    stages are read off that small result.
    """
    checked = check_messages(messages).select("error", "id")
    per_reason = checked.groupBy("error").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids")
    )
    # A neutral row guarantees the 'valid' and 'messages' stages on any input.
    neutral = messages.sparkSession.createDataFrame([(None, 0, 0)], "error string, n long, ids long")
    groups = per_reason.unionByName(neutral).groupBy("error").agg(F.sum("n").alias("n"), F.sum("ids").alias("ids"))
    stages = groups.select(
        F.when(F.col("error").isNull(), F.lit("valid")).otherwise(F.concat(F.lit("rejected:"), "error")).alias("stage"),
        "n",
    )
    totals = groups.agg(
        F.sum("n").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("error").isNull(), F.col("ids"))), F.lit(0)).alias("documents"),
    ).selectExpr("stack(2, 'messages', messages, 'documents', documents) as (stage, n)")
    return totals.unionByName(stages).select("stage", F.col("n").cast("long").alias("n"))


def reject_report(messages: DataFrame) -> DataFrame:
    """Every invalid message: seq, payload text and the first reason."""
    return rejects(check_messages(messages))


def reject_reasons_daily(messages: DataFrame) -> DataFrame:
    """Invalid messages per UTC arrival day and reason."""
    checked = check_messages(messages).filter(F.col("error").isNotNull())
    return checked.groupBy(utc_date(F.col("timestamp")).alias("day"), F.col("error").alias("reason")).agg(
        F.count(F.lit(1)).alias("n")
    )


def reject_samples(messages: DataFrame) -> DataFrame:
    """``day, error, value, n, first_seq``: every distinct invalid payload per UTC arrival day and reason.

    Payloads are the same if their bytes are; a null one is not an empty one.
    """
    rejected = check_messages(messages).filter(F.col("error").isNotNull())
    groups = rejected.groupBy(utc_date(F.col("timestamp")).alias("day"), "error", F.col("value").alias("payload")).agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
    )
    return groups.select("day", "error", payload_text(F.col("payload")).alias("value"), "n", "first_seq")


_ID_ONLY = T.StructType([T.StructField("id_str", T.StringType())])


def top_level_id(value_text: Column) -> Column:
    """The top-level ``id_str`` of a payload that is one JSON object, else null."""
    return the_object(one_object(value_text, _ID_ONLY))["id_str"]


def duplicate_versions(messages: DataFrame) -> DataFrame:
    """Ids seen in two or more messages: counts, valid ones, exact repeats, seq range."""
    checked = check_messages(messages)
    utf8_ok = F.is_valid_utf8(F.col("value").cast("string"))
    # Identical bytes have identical SHA-256 digests; grouping on the digest
    # shuffles 32 bytes per message instead of the whole payload.
    considered = computed_once(
        checked.select("seq", F.sha2(F.col("value"), 256).alias("digest"), "value", F.col("error").isNull().alias("ok")),
        F.when(utf8_ok, top_level_id(payload_text(F.col("value")))),
        "key_id",
    ).filter(F.col("key_id").isNotNull())
    # A message repeats an earlier one when the same id already arrived with
    # identical bytes: messages minus distinct payloads per id.
    per_payload = considered.drop("value").groupBy("key_id", "digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if("ok").alias("valid"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    per_id = per_payload.groupBy("key_id").agg(
        F.sum("copies").alias("messages"),
        F.sum("valid").alias("valid"),
        (F.sum("copies") - F.count(F.lit(1))).alias("exact_repeats"),
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
    )
    return per_id.filter(F.col("messages") >= 2).select(
        F.col("key_id").alias("id"), "messages", "valid", "exact_repeats", "first_seq", "last_seq"
    )


def valid_lags(messages: DataFrame) -> DataFrame:
    """Valid messages with ``lag``: arrival minus post time, in seconds."""
    checked = check_messages(messages).filter(F.col("error").isNull())
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("created_at"))) / 1e6
    return checked.select("seq", "id", "created_at", "timestamp", lag.alias("lag"))


def arrival_lag_buckets(messages: DataFrame) -> DataFrame:
    """Valid messages per lag class; all five classes appear."""
    lag = F.col("lag")
    cls = None
    for name, lo, hi in LAG_CLASSES:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag >= lo)
        if hi is not None:
            cond = cond & (lag < hi)
        cls = F.when(cond, F.lit(name)) if cls is None else cls.when(cond, F.lit(name))
    hits = valid_lags(messages).select(cls.alias("lag_class"), F.lit(1).alias("w"))
    zeros = messages.sparkSession.createDataFrame([(c[0], 0) for c in LAG_CLASSES], "lag_class string, w int")
    return hits.unionByName(zeros).groupBy("lag_class").agg(F.sum("w").cast("long").alias("n"))


def arrival_lag_quantiles(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per arrival day: messages and approximate 50th, 90th and 99th lag percentiles.

    ``percentile_approx`` keeps a bounded sketch per day; with accuracy
    10000 the rank error is at most n / 10000.
    """
    lags = valid_lags(messages)
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    per_day = lags.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return per_day.select("day", "n", *(F.col("q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))))


def late_arrivals(messages: DataFrame, allowance: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Valid messages arriving after their UTC half-day bucket closed plus ``allowance``."""
    lags = valid_lags(messages)
    half_day = 12 * 3600 * 1_000_000
    created = F.unix_micros(F.col("created_at"))
    bucket_end = (F.floor(created / half_day).cast("long") + 1) * half_day
    late_us = F.unix_micros(F.col("timestamp")) - bucket_end - int(allowance / dt.timedelta(microseconds=1))
    return (
        lags.select("seq", "id", "created_at", F.col("timestamp").alias("arrived"), (late_us / 1e6).alias("late_seconds"))
        .filter(F.col("late_seconds") > 0)
    )


def topic_partition_summary(messages: DataFrame) -> DataFrame:
    """Per partition: messages, offset range and gaps, time range, null payloads."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("gaps"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def replay_start_offsets(messages: DataFrame, start_time) -> DataFrame:
    """Per partition, the least offset whose timestamp is at or after ``start_time``."""
    return (
        messages.filter(F.col("timestamp") >= ts_lit(start_time))
        .groupBy("partition")
        .agg(F.min("offset").alias("start_offset"))
    )


def replayed_messages(messages: DataFrame) -> DataFrame:
    """Messages as a reader sees them: their place in the topic and their payload as text."""
    return messages.select("seq", "partition", "offset", "timestamp", payload_text(F.col("value")).alias("value"))


def place_boxes(messages: DataFrame) -> DataFrame:
    """Per place name: the box of its valid message with the greatest seq.

    West and east are the least and greatest longitude of the first ring's
    corners, south and north the least and greatest latitude.
    """
    checked = check_posts(parse_posts(messages)).filter(F.col("error").isNull())
    ring = F.get(F.col("post.place.bounding_box.coordinates"), 0)
    west, south, east, north = box_of_ring(ring)
    boxes = checked.select(
        "seq",
        F.col("city").alias("full_name"),
        west.alias("west"),
        south.alias("south"),
        east.alias("east"),
        north.alias("north"),
    )
    return latest_per_key(boxes, "full_name", "seq").drop("seq")
