"""Parse post times like ``Wed Apr 22 09:40:47 +0000 2020`` into UTC instants.

English day and month names in any case; the weekday is checked for form
only, not against the date; the day has one or two digits; fields are
separated by one or more spaces; the offset is ``+hhmm`` or ``-hhmm``. The
result is null unless the text names a real date and time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POST_TIME_PATTERN = (
    r"(?i)^(mon|tue|wed|thu|fri|sat|sun) +"
    r"(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +"
    r"([0-9]{1,2}) +([0-9]{2}):([0-9]{2}):([0-9]{2}) +"
    r"([+-])([0-9]{2})([0-9]{2}) +([0-9]{4})\z"
)
# Month abbreviations in calendar order; a month's number is its position.
MONTHS = "janfebmaraprmayjunjulaugsepoctnovdec"


def post_time_parts(raw: Column) -> Column:
    """The fields of a post time, reordered as year, month name, day, hour,
    minute, second, offset sign, offset hours and offset minutes; null unless
    the text has the expected form."""
    return F.split(
        F.when(raw.rlike(POST_TIME_PATTERN), F.regexp_replace(raw, POST_TIME_PATTERN, "$10|$2|$3|$4|$5|$6|$7|$8|$9")),
        r"\|",
    )


def parse_post_time(raw: Column) -> Column:
    """UTC timestamp of a post time string, or null when it is not valid.

    One regular expression checks the form and reorders the fields; the date
    and time are then built with ``try_make_timestamp`` in UTC, which rejects
    impossible dates, and the offset is subtracted in epoch seconds.
    """
    return post_time_from_parts(post_time_parts(raw))


def post_time_from_parts(parts: Column) -> Column:
    """The UTC timestamp for the fields of :func:`post_time_parts`, or null."""

    def part(i: int) -> Column:
        return F.get(parts, i)

    year = part(0).try_cast("int")
    month = ((F.instr(F.lit(MONTHS), F.lower(part(1))) + 2) / 3).cast("int")
    day, hour, minute, second = (part(i).try_cast("int") for i in (2, 3, 4, 5))
    sign = F.when(part(6) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h, off_m = part(7).try_cast("int"), part(8).try_cast("int")
    local = F.try_make_timestamp(year, month, day, hour, minute, second, F.lit("UTC"))
    offset_seconds = sign * (off_h * 3600 + off_m * 60)
    in_range = (second < 60) & (off_m < 60)
    return F.when(in_range, F.timestamp_seconds(F.unix_seconds(local) - offset_seconds))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def iso_utc(ts: Column) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC (needs a UTC session)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
