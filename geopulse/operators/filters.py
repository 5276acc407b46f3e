"""Row filters: time ranges, dashboard filters, text, paths and boxes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.config import DEFAULT_NOW, PRESETS
from geopulse.functions.text import whitespace_tokens

FILTER_FIELDS = ("user_name", "city", "country_code", "country")
ROUNDING_UNITS = ("year", "month", "day", "hour", "minute")


def as_instant(t: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(t, str):
        t = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc)


def ts_lit(t: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session zone."""
    t = as_instant(t)
    micros = (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def preset_span(preset: str | None) -> dt.timedelta:
    """The look-back of a time-picker preset; null means 30 days."""
    for name, amount, unit in PRESETS:
        if name == (preset or "30d"):
            return dt.timedelta(**{unit: amount})
    raise ValueError(f"unknown preset {preset!r}")


def prune_days(df: DataFrame, lo, hi, column: str = "day") -> DataFrame:
    """On a store partitioned by UTC day, keep only the day folders a range needs.

    Spark cannot derive a partition filter from a predicate on
    ``created_at``, so the matching range of ``day`` is added explicitly; a
    row with ``created_at`` in ``[lo, hi]`` always has ``day`` in
    ``[date(lo), date(hi)]``. Tables without the column are returned as is.
    ``lo`` and ``hi`` are instants or timestamp columns.
    """
    if column not in df.columns:
        return df

    def day_of(t):
        if isinstance(t, Column):
            return F.to_date(t)
        return F.lit(as_instant(t).date())

    return df.filter(F.col(column).between(day_of(lo), day_of(hi)))


def in_time_range(
    now: dt.datetime | str = DEFAULT_NOW,
    back: dt.timedelta = dt.timedelta(days=30),
    ahead: dt.timedelta = dt.timedelta(days=1),
    column: str = "created_at",
) -> Column:
    """``column`` in ``[now - back, now + ahead]``, both ends included.

    The bounds are literals, so the predicate reaches the Parquet scan.
    """
    now = as_instant(now)
    return F.col(column).between(ts_lit(now - back), ts_lit(now + ahead))


def filter_time_range(df: DataFrame, now=DEFAULT_NOW, back=dt.timedelta(days=30), ahead=dt.timedelta(days=1)) -> DataFrame:
    """Rows with ``created_at`` in ``[now - back, now + ahead]``, both ends included."""
    now = as_instant(now)
    return prune_days(df, now - back, now + ahead).filter(in_time_range(now, back, ahead))


def documents_in_preset(df: DataFrame, now=DEFAULT_NOW, preset: str | None = "30d", ahead=dt.timedelta(days=1)) -> DataFrame:
    """Rows the time picker selects for a preset such as ``7d``."""
    return filter_time_range(df, now, preset_span(preset), ahead)


def value_filter(field: str, values: Iterable[str]) -> Column:
    """Exact, case-sensitive membership; null never passes, no values pass nothing."""
    if field not in FILTER_FIELDS:
        raise ValueError(f"cannot filter on {field!r}")
    vals = [v for v in values if v is not None]
    if not vals:
        return F.lit(False)
    return F.coalesce(F.col(field).isin(vals), F.lit(False))


def apply_filters(
    df: DataFrame,
    now=DEFAULT_NOW,
    back=dt.timedelta(days=30),
    ahead=dt.timedelta(days=1),
    filters: Sequence[tuple[str, Sequence[str], bool]] = (("country", ("United States", "India"), True),),
) -> DataFrame:
    """The time filter and every active value filter, as one conjunction."""
    cond = in_time_range(now, back, ahead)
    for field, values, active in filters:
        if active:
            cond = cond & value_filter(field, values)
    now = as_instant(now)
    return prune_days(df, now - back, now + ahead).filter(cond)


def rounded_bounds(now, unit: str, lo: dict, hi: dict) -> tuple[Column, Column]:
    """``date_trunc(unit, now)`` shifted by calendar amounts, as literals.

    Amounts are given as ``{"years", "months", "days", "hours", "minutes"}``;
    adding months or years clamps the day to the month's last day.
    """
    if unit not in ROUNDING_UNITS:
        raise ValueError(f"unit must be one of {ROUNDING_UNITS}")
    base = F.date_trunc(unit, ts_lit(now))

    def shift(amount: dict) -> Column:
        known = {"years", "months", "days", "hours", "minutes"}
        if set(amount) - known:
            raise ValueError(f"amounts must be among {sorted(known)}")
        return base + F.make_interval(
            F.lit(int(amount.get("years", 0))),
            F.lit(int(amount.get("months", 0))),
            F.lit(0),
            F.lit(int(amount.get("days", 0))),
            F.lit(int(amount.get("hours", 0))),
            F.lit(int(amount.get("minutes", 0))),
            F.lit(0),
        )

    return shift(lo), shift(hi)


def filter_rounded_range(df: DataFrame, now=DEFAULT_NOW, unit="day", lo=None, hi=None) -> DataFrame:
    """Rows between calendar-rounded, shifted bounds such as today minus 7 days."""
    lo_c, hi_c = rounded_bounds(now, unit, {"days": -7} if lo is None else lo, {"days": 1} if hi is None else hi)
    return prune_days(df, lo_c, hi_c).filter(F.col("created_at").between(lo_c, hi_c))


def match_lowercase(df: DataFrame, field: str = "country", value: str = "united states") -> DataFrame:
    """Rows whose whole value equals ``value`` ignoring case; no other folding."""
    return df.filter(F.lower(F.col(field)) == F.lower(F.lit(value))).select("id", F.col(field).alias("value"))


def search_tokens(df: DataFrame, terms: Sequence[str] = ("#covid19", "home")) -> DataFrame:
    """Rows whose text has every term as a white-space token, case-sensitive."""
    tokens = whitespace_tokens(F.col("text"))
    cond = F.lit(True)
    for t in terms:
        cond = cond & F.coalesce(F.array_contains(tokens, F.lit(t)), F.lit(False))
    return df.filter(cond).select("id", F.coalesce(F.size(tokens), F.lit(0)).cast("int").alias("n_tokens"))


def path_descendants(df: DataFrame, path: str = "/health", field: str = "folder") -> DataFrame:
    """Rows whose folder is ``path`` or below it."""
    c = F.col(field)
    return df.filter((c == path) | c.startswith(path + "/")).select("query_id", c.alias("folder"))


def ancestor_paths(path: str) -> list[str]:
    """The path and every prefix ending just before a '/' after its first character."""
    out = [path[:i] for i in range(1, len(path)) if path[i] == "/"]
    return out + [path]


def path_ancestors(df: DataFrame, path: str = "/health/ashmor/belcor", field: str = "folder") -> DataFrame:
    """Rows whose folder is ``path`` or one of its ancestors."""
    c = F.col(field)
    return df.filter(c.isin(ancestor_paths(path))).select("query_id", c.alias("folder"))


def points_in_box(df: DataFrame, west=-125.0, south=24.0, east=-66.0, north=50.0) -> DataFrame:
    """Rows with latitude in [south, north] and longitude in [west, east]."""
    return df.filter(F.col("latitude").between(south, north) & F.col("longitude").between(west, east)).select(
        "id", "latitude", "longitude"
    )
