"""Plain-Python restatements of the rules, used as test oracles.

They run on a handful of rows collected in tests, never inside the library.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import re

TRACKED = {"#corona", "#coronavirus", "#covid", "#stayathome", "#stayhome", "#coronalockdown", "#covid19", "#covid2019"}
TAG_RE = re.compile(r"(?:^|[^\w])(#\w+)")
TIME_RE = re.compile(
    r"^(mon|tue|wed|thu|fri|sat|sun) +(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +"
    r"([0-9]{1,2}) +([0-9]{2}):([0-9]{2}):([0-9]{2}) +([+-])([0-9]{2})([0-9]{2}) +([0-9]{4})\Z",
    re.IGNORECASE,
)
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def tags(text):
    if text is None:
        return []
    # Python's \w is letters, digits and '_' in Unicode, as \p{L}\p{N}_ is.
    return TAG_RE.findall(text.lower())


def has_tracked(text):
    return any(t in TRACKED for t in tags(text))


def parse_time(s):
    if not isinstance(s, str):
        return None
    m = TIME_RE.match(s)
    if not m:
        return None
    _, mon, d, hh, mi, ss, sign, oh, om, y = m.groups()
    try:
        local = dt.datetime(int(y), MONTHS.index(mon.lower()) + 1, int(d), int(hh), int(mi), int(ss), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    if int(om) >= 60:
        return None
    off = (int(oh) * 3600 + int(om) * 60) * (-1 if sign == "-" else 1)
    return local - dt.timedelta(seconds=off)


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def check(value: bytes | None):
    """(document dict or None, reason or None) for one payload."""
    if value is None:
        return None, "malformed_json"
    try:
        o = json.loads(value.decode("utf-8"))
    except Exception:
        return None, "malformed_json"
    if not isinstance(o, dict):
        return None, "malformed_json"
    user, place = o.get("user"), o.get("place")
    if user is not None and not isinstance(user, dict):
        return None, "malformed_json"
    if place is not None and not isinstance(place, dict):
        return None, "malformed_json"
    bb = place.get("bounding_box") if isinstance(place, dict) else None
    if bb is not None and not isinstance(bb, dict):
        return None, "malformed_json"
    coords = bb.get("coordinates") if isinstance(bb, dict) else None
    if coords is not None:
        ok = isinstance(coords, list) and all(
            isinstance(r, list) and all(isinstance(c, list) and all(_is_num(v) for v in c) for c in r) for r in coords
        )
        if not ok:
            return None, "malformed_json"
    ca = o.get("created_at")
    ts = parse_time(ca) if isinstance(ca, str) else None
    if ca is not None and ts is None:
        return None, "bad_created_at"
    if not coords or len(coords[0]) < 3 or any(len(c) != 2 for c in coords[0]):
        return None, "bad_bounding_box"
    ring = coords[0]

    def s(x):
        if x is None:
            return None
        return x if isinstance(x, str) else json.dumps(x)

    doc = {
        "id": s(o.get("id_str")),
        "user_name": s((user or {}).get("screen_name")),
        "created_at": ts,
        "text": s(o.get("text")),
        "latitude": (ring[0][1] + ring[1][1]) / 2,
        "longitude": (ring[0][0] + ring[2][0]) / 2,
        "city": s(place.get("full_name")),
        "country_code": s(place.get("country_code")),
        "country": s(place.get("country")),
    }
    for c in ("id", "user_name", "created_at", "text", "city", "country_code", "country"):
        if doc[c] is None:
            return None, f"missing:{c}"
    return doc, None


def haversine(lat1, lon1, lat2, lon2, r=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(math.sqrt(a))


def in_polygon(x, y, ring):
    n = len(ring)
    inside = False
    for i in range(n):
        xi, yi = ring[i]
        xj, yj = ring[(i + 1) % n]
        if (xj - xi) * (y - yi) - (yj - yi) * (x - xi) == 0 and min(xi, xj) <= x <= max(xi, xj) and min(yi, yj) <= y <= max(yi, yj):
            return True
        if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
            inside = not inside
    return inside


def add_months(t: dt.datetime, k: int) -> dt.datetime:
    m = t.month - 1 + k
    y = t.year + m // 12
    m = m % 12 + 1
    d = min(t.day, calendar.monthrange(y, m)[1])
    return t.replace(year=y, month=m, day=d)
