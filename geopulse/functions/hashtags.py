"""Hashtag extraction, matched as whole tags and ignoring case."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from geopulse.config import HASHTAG_PATTERN, TRACKED_TAGS


def hashtags(text: Column) -> Column:
    """All hashtags of a text, lower-cased, in order (repeats kept)."""
    return F.regexp_extract_all(F.lower(text), F.lit(HASHTAG_PATTERN), 1)


def has_tracked_tag(text: Column, tags: Iterable[str] = TRACKED_TAGS) -> Column:
    """True when the text carries any of the tags; false for a null text."""
    wanted = [t.lower() for t in tags]
    return F.coalesce(F.exists(hashtags(text), lambda t: t.isin(wanted)), F.lit(False))
