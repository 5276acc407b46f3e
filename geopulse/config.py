"""Constants shared by the jobs: tracked hashtags, presets and defaults."""

from __future__ import annotations

import datetime as _dt

# The hashtags that the collector tracks, lower-cased, in the order the
# collector subscribes to them.
TRACKED_TAGS: tuple[str, ...] = (
    "#corona",
    "#coronavirus",
    "#covid",
    "#stayathome",
    "#stayhome",
    "#coronalockdown",
    "#covid19",
    "#covid2019",
)

# A hashtag is '#' followed by letters, digits or '_' that does not follow a
# letter, digit or '_'. Group 1 is the tag. Applied to lower-cased text.
HASHTAG_PATTERN = r"(?:^|[^\p{L}\p{N}_])(#[\p{L}\p{N}_]+)"

# Time-picker presets: name -> (amount, unit).
PRESETS: tuple[tuple[str, int, str], ...] = (
    ("5m", 5, "minutes"),
    ("15m", 15, "minutes"),
    ("1h", 1, "hours"),
    ("6h", 6, "hours"),
    ("12h", 12, "hours"),
    ("24h", 24, "hours"),
    ("7d", 7, "days"),
    ("30d", 30, "days"),
)

# Fixed-width histogram intervals, in seconds, in increasing order.
FIXED_INTERVALS: tuple[tuple[str, int], ...] = (
    ("1s", 1),
    ("1m", 60),
    ("5m", 300),
    ("10m", 600),
    ("30m", 1800),
    ("1h", 3600),
    ("3h", 3 * 3600),
    ("12h", 12 * 3600),
    ("1d", 24 * 3600),
    ("1w", 7 * 24 * 3600),
)
CALENDAR_INTERVALS: tuple[tuple[str, int], ...] = (("1M", 1), ("1y", 12))

# The moment the saved dashboard is evaluated at unless a job is told otherwise.
DEFAULT_NOW = _dt.datetime(2024, 4, 8, 9, 40, 47, tzinfo=_dt.timezone.utc)

# Constant coordinates of the basic-document job.
BASIC_LAT = 33.704538
BASIC_LNG = -118.668404

# Mean Earth radius used for distances and spherical areas, in km.
EARTH_RADIUS_KM = 6371.0088

# Micro-batch interval of the indexing jobs and refresh intervals of the panels.
INDEX_TRIGGER = "20 seconds"
# A backlog of files is read in micro-batches of about this size, every file in turn.
BATCH_BYTES = 64 << 30
TOTAL_REFRESH = "2 seconds"
HISTOGRAM_REFRESH_SECONDS = 15

DOCUMENT_COLUMNS: tuple[str, ...] = (
    "id",
    "user_name",
    "created_at",
    "text",
    "latitude",
    "longitude",
    "city",
    "country_code",
    "country",
)
# Columns compared when reporting what changed between two versions of a post.
COMPARED_COLUMNS: tuple[str, ...] = DOCUMENT_COLUMNS[1:]
