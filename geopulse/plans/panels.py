"""Dashboard jobs over the document store (``geo_documents``)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.config import DEFAULT_NOW, TRACKED_TAGS
from geopulse.operators import changes, dashboard, facets, filters, histograms, ordering, spatial
from geopulse.session import use_utc
from geopulse.sources.tables import read_table

THIRTY_DAYS = dt.timedelta(days=30)
ONE_DAY = dt.timedelta(days=1)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "geo_documents")


def _in_range(spark, tables_dir, now) -> DataFrame:
    return filters.filter_time_range(_docs(spark, tables_dir), now, THIRTY_DAYS, ONE_DAY)


def total_hits(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, back=THIRTY_DAYS, ahead=ONE_DAY) -> DataFrame:
    """Hits panel: documents created in ``[now - back, now + ahead]``."""
    return facets.total_hits(filters.filter_time_range(_docs(spark, tables_dir), now, back, ahead))


def ticker_change(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, width=THIRTY_DAYS, ago=dt.timedelta(minutes=5)) -> DataFrame:
    """Ticker panel: a 30-day range ending now against the same range moved back."""
    return facets.ticker_change(_docs(spark, tables_dir), now, width, ago)


def country_facet(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, fields: Sequence[str] = ("country",), limit: int | None = 10) -> DataFrame:
    """Country filter panel: top values per listed field in the range."""
    return facets.facet_counts(_in_range(spark, tables_dir, now), fields, limit)


def time_histogram(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, start=None, end=None, gap=histograms.TWELVE_HOURS) -> DataFrame:
    """Time-series panel: 12-hour buckets anchored at the range start, zeros included."""
    return histograms.time_histogram(_docs(spark, tables_dir), now, start, end, gap)


def country_map_counts(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, limit: int | None = 200) -> DataFrame:
    """World map panel: documents per country code, top 200."""
    return facets.top_values(_in_range(spark, tables_dir, now), "country_code", limit, out="country_code")


def top_countries(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, field: str = "country", k: int | None = 200) -> DataFrame:
    """Tag cloud panel: country names ranked by documents, top 200."""
    return facets.top_values(_in_range(spark, tables_dir, now), field, k)


def dashboard_snapshot(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """All six panels under one query context, from one scan."""
    return dashboard.dashboard_snapshot(_docs(spark, tables_dir), now)


def filtered_dashboard(
    spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, value_filters=(("country", ("United States", "India"), True),)
) -> DataFrame:
    """All six panels narrowed by the dashboard's one filter list, as after a picked country."""
    return dashboard.dashboard_snapshot(_docs(spark, tables_dir), now, value_filters)


def documents_in_range(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, preset: str | None = "30d", ahead=ONE_DAY) -> DataFrame:
    """Documents the time picker selects for a preset."""
    return filters.documents_in_preset(_docs(spark, tables_dir), now, preset, ahead)


def apply_filters(
    spark: SparkSession,
    tables_dir: str,
    now=DEFAULT_NOW,
    back=THIRTY_DAYS,
    ahead=ONE_DAY,
    value_filters=(("country", ("United States", "India"), True),),
) -> DataFrame:
    """The time filter and the active value filters, each (field, values, active)."""
    return filters.apply_filters(_docs(spark, tables_dir), now, back, ahead, value_filters)


def preset_totals(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, ahead=ONE_DAY) -> DataFrame:
    """Documents for every time-picker preset, in one pass."""
    return facets.preset_totals(_docs(spark, tables_dir), now, ahead)


def histogram_intervals(
    spark: SparkSession,
    tables_dir: str,
    start="2024-04-01T09:40:47Z",
    end="2024-04-09T09:40:47Z",
    interval: str = "1h",
    tz: str = "America/New_York",
) -> DataFrame:
    """Fixed-width buckets of a chosen width, labelled in a chosen time zone."""
    return histograms.histogram_intervals(_docs(spark, tables_dir), start, end, interval, tz)


def histogram_calendar(
    spark: SparkSession, tables_dir: str, start="2019-01-31T00:00:00Z", end="2024-04-09T09:40:47Z", interval: str = "1M"
) -> DataFrame:
    """Buckets of calendar months or years stepped from the start."""
    return histograms.calendar_histogram(_docs(spark, tables_dir), start, end, interval)


def histogram_auto_interval(
    spark: SparkSession, tables_dir: str, start="2024-03-09T09:40:47Z", end="2024-04-09T09:40:47Z", resolution: int = 100
) -> DataFrame:
    """The smallest listed width giving at most ``resolution`` buckets."""
    return histograms.histogram_auto_interval(_docs(spark, tables_dir), start, end, resolution)


def histogram_values(
    spark: SparkSession,
    tables_dir: str,
    now=DEFAULT_NOW,
    value_field: str = "latitude",
    group_field: str = "country_code",
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    gap: dt.timedelta = histograms.TWELVE_HOURS,
) -> DataFrame:
    """Sum of a numeric field per bucket of ``gap`` and group, over the dashboard range unless told otherwise."""
    return histograms.histogram_values(_docs(spark, tables_dir), now, start, end, gap, value_field, group_field)


def histogram_shares(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, series_field: str = "country_code") -> DataFrame:
    """Stacked heights and shares of each series within each bucket."""
    return histograms.histogram_shares(_docs(spark, tables_dir), now, series_field)


def bucket_top_country(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """The leading country of each 12-hour bucket and its share."""
    return histograms.bucket_top_country(_docs(spark, tables_dir), now)


def map_field_stats(
    spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, stats_field: str = "latitude", by: str = "country_code", decimals: int = 0
) -> DataFrame:
    """Count, min, max, sum and mean of a numeric field per map region."""
    return facets.map_field_stats(_in_range(spark, tables_dir, now), stats_field, by, decimals)


def country_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per country code and UTC day, for trend charts."""
    return facets.country_daily_counts(_docs(spark, tables_dir))


def country_ticker(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, width=THIRTY_DAYS, ago=ONE_DAY) -> DataFrame:
    """The ticker per country."""
    return facets.country_ticker(_docs(spark, tables_dir), now, width, ago)


def top_posters(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, k: int | None = 20) -> DataFrame:
    """Authors ranked by documents in the range."""
    return facets.top_values(_in_range(spark, tables_dir, now), "user_name", k, out="user_name")


def page_documents(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, rows: int = 10, offset: int = 0) -> DataFrame:
    """One page of the documents in the range, in id order."""
    return ordering.page_documents(_in_range(spark, tables_dir, now), rows, offset)


def top_values_excluding(
    spark: SparkSession,
    tables_dir: str,
    now=DEFAULT_NOW,
    field: str = "country",
    exclude: Sequence[str] = ("United States", "United Kingdom"),
    k: int | None = 200,
) -> DataFrame:
    """Values ranked by documents after removing an exclusion list."""
    return facets.top_values_excluding(_in_range(spark, tables_dir, now), field, exclude, k)


def sort_alpha_only(spark: SparkSession, tables_dir: str, field: str = "city") -> DataFrame:
    """Every document in order of the letters a to z of a field."""
    return ordering.sort_alpha_only(_docs(spark, tables_dir), field)


def shuffle_documents(spark: SparkSession, tables_dir: str, seed: int = 7, k: int | None = 100) -> DataFrame:
    """Documents in a repeatable pseudo-random order."""
    return ordering.shuffle_documents(_docs(spark, tables_dir), seed, k)


def filter_rounded_range(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, unit: str = "day", lo=None, hi=None) -> DataFrame:
    """Documents between calendar-rounded, shifted bounds."""
    return filters.filter_rounded_range(_docs(spark, tables_dir), now, unit, lo, hi)


def search_tokens(spark: SparkSession, tables_dir: str, terms: Sequence[str] = ("#covid19", "home")) -> DataFrame:
    """Documents whose text has every term as a white-space token."""
    return filters.search_tokens(_docs(spark, tables_dir), terms)


def match_lowercase(spark: SparkSession, tables_dir: str, field: str = "country", value: str = "united states") -> DataFrame:
    """Documents whose whole field equals a value, ignoring case."""
    return filters.match_lowercase(_docs(spark, tables_dir), field, value)


def points_in_box(spark: SparkSession, tables_dir: str, west=-125.0, south=24.0, east=-66.0, north=50.0) -> DataFrame:
    """Documents within a latitude and a longitude range."""
    return filters.points_in_box(_docs(spark, tables_dir), west, south, east, north)


def approx_distinct_posters(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Estimated distinct authors per country code in the range."""
    return facets.approx_distinct_posters(_in_range(spark, tables_dir, now))


def place_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, authors and first and last post per place."""
    return facets.place_catalog(_docs(spark, tables_dir))


def country_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names under each country code."""
    return facets.country_name_variants(_docs(spark, tables_dir))


def tracked_tag_counts(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, tags: Sequence[str] = TRACKED_TAGS) -> DataFrame:
    """Documents in the range per tracked hashtag, zeros included."""
    return facets.tracked_tag_counts(_in_range(spark, tables_dir, now), tags)


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags used together, over the whole store, to find new tags to track."""
    return facets.hashtag_pairs(_docs(spark, tables_dir))


def country_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors' moves from country to country between consecutive posts."""
    return changes.country_moves(_docs(spark, tables_dir))


def map_tile_counts(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, zooms: range = range(13)) -> DataFrame:
    """Heat map: documents in the range per web map tile at every zoom level."""
    return spatial.map_tile_counts(_in_range(spark, tables_dir, now), zooms)


def tag_daily_counts(spark: SparkSession, tables_dir: str, tags: Sequence[str] = TRACKED_TAGS) -> DataFrame:
    """Documents per UTC day and tracked hashtag, over the whole store."""
    return facets.tag_daily_counts(_docs(spark, tables_dir), tags)
