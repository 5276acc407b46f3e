"""The collector's filters and reports over raw feed lines.

A line passes the collector when it is a JSON object, in English, carries a
tracked hashtag and has a place with at least one key. Blank lines, notices
and junk fall out without stopping anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.config import TRACKED_TAGS
from geopulse.functions.hashtags import has_tracked_tag
from geopulse.operators.ingest import computed_once, one_object, the_object

# Strings accept any JSON value and keep its text, so a numeric ``lang`` holds
# its digits; ``place`` keeps its type, which tells an object from a string.
FEED_FIELDS = T.StructType(
    [
        T.StructField("id_str", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("place", T.VariantType()),
    ]
)


def parse_feed(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``line``: the fields the collector reads, and ``is_object``."""
    parsed = computed_once(df, one_object(F.col(value), FEED_FIELDS), "_parsed")
    return parsed.withColumn("line", the_object(F.col("_parsed"))).drop("_parsed").withColumn("is_object", F.col("line").isNotNull())


def is_english(languages: Sequence[str] = ("en",)) -> Column:
    """True when the parsed line's ``lang`` is one of ``languages`` exactly."""
    return F.coalesce(F.col("line.lang").isin(list(languages)), F.lit(False))


def is_tracked(tags: Sequence[str] = TRACKED_TAGS) -> Column:
    """True when the parsed line's text carries one of ``tags`` as a whole tag."""
    return has_tracked_tag(F.col("line.text"), tags)


def is_geotagged() -> Column:
    """``place`` is a JSON object with at least one key."""
    kind = F.schema_of_variant(F.col("line.place"))
    return F.coalesce(kind.startswith("OBJECT<") & (kind != "OBJECT<>"), F.lit(False))


def accept_lines(feed: DataFrame, tags: Sequence[str] = TRACKED_TAGS, languages: Sequence[str] = ("en",)) -> DataFrame:
    """Feed rows that pass all three filters; columns unchanged."""
    parsed = parse_feed(feed)
    keep = F.col("is_object") & is_english(languages) & is_tracked(tags) & is_geotagged()
    return parsed.filter(keep).drop("line", "is_object")


def to_topic_payload(accepted: DataFrame) -> DataFrame:
    """Accepted lines as topic messages: the text unchanged, as UTF-8 bytes."""
    return accepted.select(F.col("value").cast("binary").alias("value"), "received_at")


def feed_filter_funnel(feed: DataFrame) -> DataFrame:
    """Lines surviving each collector stage, in one pass."""
    parsed = parse_feed(feed)
    post = F.col("is_object") & F.col("line.id_str").isNotNull()
    english = post & is_english()
    tracked = english & is_tracked()
    geotagged = tracked & is_geotagged()
    wide = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(post).alias("posts"),
        F.count_if(english).alias("english"),
        F.count_if(tracked).alias("tracked"),
        F.count_if(geotagged).alias("geotagged"),
    )
    return wide.selectExpr(
        "stack(5, 'lines', lines, 'posts', posts, 'english', english, 'tracked', tracked, 'geotagged', geotagged) as (stage, n)"
    )


def feed_language_mix(feed: DataFrame) -> DataFrame:
    """Per language value: JSON-object lines, and how many are tracked or geotagged."""
    parsed = parse_feed(feed).filter(F.col("is_object"))
    return parsed.groupBy(F.col("line.lang").alias("lang")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_tracked()).alias("tracked"),
        F.count_if(is_geotagged()).alias("geotagged"),
    )


def feed_resend_counts(feed: DataFrame) -> DataFrame:
    """Posts delivered in two or more lines: lines, distinct payloads, exact repeats.

    Three partial aggregations, each reducing before its shuffle: per exact
    line, per payload, per id.
    """
    parsed = parse_feed(feed).filter(F.col("is_object") & F.col("line.id_str").isNotNull())
    # Lines are compared through the SHA-256 digest of their text, so the
    # shuffles carry 32 bytes per line instead of the whole payload.
    lines = parsed.select(F.col("line.id_str").alias("id"), F.sha2(F.col("value"), 256).alias("digest"), "received_at")
    per_line = lines.groupBy("id", "digest", "received_at").agg(F.count(F.lit(1)).alias("copies"))
    per_payload = per_line.groupBy("id", "digest").agg(
        F.sum("copies").alias("lines"),
        F.count(F.lit(1)).alias("pairs"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    per_id = per_payload.groupBy("id").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("payloads"),
        F.sum("pairs").alias("pairs"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
    return per_id.filter(F.col("lines") >= 2).select(
        "id",
        "lines",
        "payloads",
        (F.col("lines") - F.col("pairs")).alias("exact_repeats"),
        "first_received",
        "last_received",
    )


def track_hashtags(feed: DataFrame, tags: Sequence[str] = TRACKED_TAGS) -> DataFrame:
    """Feed rows whose post text carries one of ``tags`` as a whole tag, any case."""
    return parse_feed(feed).filter(is_tracked(tags)).drop("line", "is_object")


def filter_language(feed: DataFrame, languages: Sequence[str] = ("en",)) -> DataFrame:
    """Feed rows whose post is in one of ``languages`` (exact codes)."""
    return parse_feed(feed).filter(F.col("is_object") & is_english(languages)).drop("line", "is_object")


def filter_geotagged(feed: DataFrame) -> DataFrame:
    """Feed rows whose post has a place object with at least one key."""
    return parse_feed(feed).filter(F.col("is_object") & is_geotagged()).drop("line", "is_object")
