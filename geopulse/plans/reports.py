"""Jobs over the topic, the raw feed, saved queries and map areas."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.config import DEFAULT_NOW
from geopulse.operators import changes, feed, filters, histograms, saved, spatial, topic
from geopulse.operators.facets import multivalued_facet as _multivalued_facet
from geopulse.operators.ordering import sort_documents as _sort_documents
from geopulse.session import use_utc
from geopulse.sources.tables import read_table, table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


# Topic reports ---------------------------------------------------------------


def index_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages at each indexing stage."""
    return topic.index_stage_counts(_read(spark, tables_dir, "topic_messages"))


def reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that cannot become a document, with payload and reason.

    The report is written to a reject folder next to the documents of the
    same run, and read back from there.
    """
    from geopulse.config import DOCUMENT_COLUMNS
    from geopulse.operators.ingest import check_messages, rejects, valid_documents
    from geopulse.session import new_work_folder

    work = new_work_folder(spark, "rejects")
    # Each payload is parsed once, into a table that both outputs read.
    parsed = check_messages(_read(spark, tables_dir, "topic_messages")).select("seq", "value", *DOCUMENT_COLUMNS, "error")
    parsed.write.parquet(f"{work}/checked")
    checked = spark.read.schema(parsed.schema).parquet(f"{work}/checked")
    valid_documents(checked).write.parquet(f"{work}/documents")
    rejects(checked).write.parquet(f"{work}/rejects")
    return spark.read.parquet(f"{work}/rejects")


def reject_reasons_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per arrival day and reason."""
    return topic.reject_reasons_daily(_read(spark, tables_dir, "topic_messages"))


def reject_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What broke: every distinct rejected payload per arrival day and reason."""
    return topic.reject_samples(_read(spark, tables_dir, "topic_messages"))


def duplicate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post ids carried by more than one message."""
    return topic.duplicate_versions(_read(spark, tables_dir, "topic_messages"))


def version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields that changed between the first and last valid version of a post."""
    from geopulse.operators.store import version_changes as changes

    return changes(_read(spark, tables_dir, "topic_messages"))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lag percentiles per arrival day."""
    return topic.arrival_lag_quantiles(_read(spark, tables_dir, "topic_messages"))


def arrival_lag_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages per lag class."""
    return topic.arrival_lag_buckets(_read(spark, tables_dir, "topic_messages"))


def late_arrivals(spark: SparkSession, tables_dir: str, allowance=dt.timedelta(hours=1)) -> DataFrame:
    """Valid messages that arrive after their bucket closed plus an allowance."""
    return topic.late_arrivals(_read(spark, tables_dir, "topic_messages"), allowance)


def topic_partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-partition message counts, offsets, gaps and times."""
    return topic.topic_partition_summary(_read(spark, tables_dir, "topic_messages"))


def rank_box_overlap(
    spark: SparkSession,
    tables_dir: str,
    west: float = -100.0,
    south: float = 30.0,
    east: float = -80.0,
    north: float = 45.0,
    predicate: str = "intersects",
    score: str = "overlapRatio",
) -> DataFrame:
    """Place boxes related to a query box, ranked by overlap or area."""
    places = topic.place_boxes(_read(spark, tables_dir, "topic_messages"))
    return spatial.rank_box_overlap(places, west, south, east, north, predicate, score)


# Feed reports ----------------------------------------------------------------


def feed_filter_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines surviving each collector stage."""
    return feed.feed_filter_funnel(_read(spark, tables_dir, "feed_lines"))


def feed_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines per language, tracked and geotagged."""
    return feed.feed_language_mix(_read(spark, tables_dir, "feed_lines"))


def feed_resend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts the feed delivered more than once."""
    return feed.feed_resend_counts(_read(spark, tables_dir, "feed_lines"))


def feed_outages(spark: SparkSession, tables_dir: str, silence: dt.timedelta = dt.timedelta(seconds=90)) -> DataFrame:
    """Periods without any line from the feed, to know what to backfill."""
    use_utc(spark)
    return changes.feed_outages(spark.read.parquet(table_path(tables_dir, "feed_lines")), silence)


# Saved queries ---------------------------------------------------------------


def weighted_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved query terms expanded into term and weight."""
    return saved.weighted_terms(_read(spark, tables_dir, "saved_queries"))


def path_descendants(spark: SparkSession, tables_dir: str, path: str = "/health") -> DataFrame:
    """Saved queries at or below a folder."""
    return filters.path_descendants(_read(spark, tables_dir, "saved_queries"), path)


def path_ancestors(spark: SparkSession, tables_dir: str, path: str = "/health/ashmor/belcor") -> DataFrame:
    """Saved queries in a folder or one of its ancestors."""
    return filters.path_ancestors(_read(spark, tables_dir, "saved_queries"), path)


def multivalued_facet(spark: SparkSession, tables_dir: str, field: str = "countries") -> DataFrame:
    """Rows per element of an array column of the saved queries."""
    return _multivalued_facet(_read(spark, tables_dir, "saved_queries"), field)


def sort_documents(spark: SparkSession, tables_dir: str, field: str = "folder", ascending: bool = True, missing: str = "last") -> DataFrame:
    """Saved queries sorted by a field with missing values placed as asked."""
    return _sort_documents(_read(spark, tables_dir, "saved_queries"), field, ascending, missing)


def saved_query_counts(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Document counts of every active saved query."""
    return saved.saved_query_counts(
        _read(spark, tables_dir, "saved_queries"), _read(spark, tables_dir, "geo_documents"), now
    )


# Places ------------------------------------------------------------------------


def place_box_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a place's bounding box, and how far its centre moved."""
    return changes.place_box_drift(_read(spark, tables_dir, "place_versions"))


# Map areas -------------------------------------------------------------------


def _area_vertices(areas: DataFrame, area_id: int) -> list[tuple[float, float]]:
    """The vertices of one area. Areas are unique by id, so this is one row."""
    rows = areas.filter(F.col("area_id") == area_id).select("vertices").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one area with id {area_id}, found {len(rows)}")
    return [(float(v["lon"]), float(v["lat"])) for v in rows[0]["vertices"]]


def points_in_polygon(spark: SparkSession, tables_dir: str, area_id: int = 1000) -> DataFrame:
    """Documents inside one map area's polygon, edges included."""
    verts = _area_vertices(_read(spark, tables_dir, "areas"), area_id)
    docs = _read(spark, tables_dir, "geo_documents")
    return spatial.polygon_filter(docs, verts).select("id", "latitude", "longitude")


def area_post_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents inside each map area."""
    return spatial.area_post_counts(_read(spark, tables_dir, "geo_documents"), _read(spark, tables_dir, "areas"))


def area_time_histogram(spark: SparkSession, tables_dir: str, area_id: int = 1000, now=DEFAULT_NOW) -> DataFrame:
    """The dashboard histogram restricted to one area."""
    verts = _area_vertices(_read(spark, tables_dir, "areas"), area_id)
    inside = spatial.polygon_filter(_read(spark, tables_dir, "geo_documents"), verts)
    return histograms.time_histogram(inside, now)


def nearest_posts(
    spark: SparkSession, tables_dir: str, lat: float = 39.0, lon: float = -98.0, radius_km: float = 800.0, k: int | None = 50
) -> DataFrame:
    """Documents within a radius, nearest first."""
    return spatial.nearest_posts(_read(spark, tables_dir, "geo_documents"), lat, lon, radius_km, k)




def area_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per map area and UTC day, for trend charts of an area."""
    return spatial.area_daily_counts(_read(spark, tables_dir, "geo_documents"), _read(spark, tables_dir, "areas"))
