"""Compare query results as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v, digits: int = 6):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v if digits is None else round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v) if digits is None else round(float(v), digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in records)


def diff(spark_rows, duck_rows, digits: int = 6) -> str:
    a, b = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return f"{sum(a.values())} vs {sum(b.values())} rows; only spark: {only_a}; only duckdb: {only_b}"
