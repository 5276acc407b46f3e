"""Laws that hold for any input: conservation, partition independence, order."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geopulse.operators import facets
from geopulse.operators.ingest import check_messages, latest_per_key, valid_documents
from geopulse.operators.ranking import with_position
from geopulse.sources.tables import TOPIC_SCHEMA

from .test_rules import post

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up payload variants: valid posts, edits, and broken shapes.
payloads = st.one_of(
    st.builds(lambda i, c: post(id_str=str(i), place__country=c), st.integers(1, 6), st.sampled_from(["A", "B", "C "])),
    st.builds(lambda i: post(id_str=str(i), created_at="Xxx Apr 22 09:40:47 +0000 2020"), st.integers(1, 6)),
    st.builds(lambda i: post(id_str=str(i), place=None), st.integers(1, 6)),
    st.sampled_from(["", "{", "[]", '{"limit": {"track": 3}}', None]),
    st.text(max_size=20),
)


def frame(spark, items, parts):
    rows = [
        (i, "t", i % 3, i, dt.datetime(2024, 4, 1, tzinfo=UTC), None, None if p is None else p.encode("utf-8"))
        for i, p in enumerate(items)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA).repartition(parts)


@SETTINGS
@given(items=st.lists(payloads, max_size=25), parts=st.integers(1, 5))
def test_every_message_is_accepted_or_rejected_once(spark, items, parts):
    checked = check_messages(frame(spark, items, parts))
    row = checked.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("error").isNull()).alias("ok"),
        F.count_if(F.col("error").isNotNull()).alias("bad"),
    ).first()
    assert row["n"] == len(items) == row["ok"] + row["bad"]


@SETTINGS
@given(items=st.lists(payloads, max_size=25), parts=st.integers(1, 5))
def test_latest_version_does_not_depend_on_partitioning(spark, items, parts):
    one = latest_per_key(valid_documents(check_messages(frame(spark, items, 1))), "id", "seq")
    many = latest_per_key(valid_documents(check_messages(frame(spark, items, parts))), "id", "seq")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    latest = {}
    for i, p in enumerate(items):
        try:
            o = json.loads(p) if p else None
        except ValueError:
            o = None
        if isinstance(o, dict) and o.get("place") and o.get("created_at", "").startswith("Wed"):
            latest[o["id_str"]] = o["place"]["country"]
    assert {r["id"]: r["country"] for r in many.collect()} == latest


@SETTINGS
@given(keys=st.lists(st.sampled_from(["a", "b", "", None, "c"]), max_size=40), parts=st.integers(1, 6))
def test_positions_follow_the_order(spark, keys, parts):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i long")
    out = with_position(df, [F.col("k").asc_nulls_last(), F.col("i").asc()], partitions=parts).collect()
    expected = sorted(range(len(keys)), key=lambda i: (keys[i] is None, keys[i] or "", i))
    assert [r["i"] for r in sorted(out, key=lambda r: r["pos"])] == expected
    assert sorted(r["pos"] for r in out) == list(range(1, len(keys) + 1))


@SETTINGS
@given(values=st.lists(st.sampled_from(["x", "y", "Y", "y ", None]), max_size=40))
def test_unlimited_facet_counts_add_up(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "country string")
    rows = facets.facet_counts(df, ("country",), None).collect()
    assert sum(r["n"] for r in rows) == sum(v is not None for v in values)
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))


WEEKDAYS = ["Mon", "tue", "WED", "Thu", "Fri", "Sat", "Sun", "Xxx"]
MONTH_NAMES = ["Jan", "feb", "MAR", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Foo"]


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from(WEEKDAYS),
            st.sampled_from(MONTH_NAMES),
            st.integers(0, 32),
            st.integers(0, 25),
            st.integers(0, 61),
            st.integers(0, 61),
            st.sampled_from(["+", "-", "*"]),
            st.integers(0, 20),
            st.integers(0, 70),
            st.integers(1969, 2040),
            st.sampled_from([" ", "  "]),
            st.booleans(),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_post_time_parser_matches_the_rule(spark, parts):
    from geopulse.functions.timeparse import parse_post_time

    from . import brute

    texts = []
    for wd, mon, d, h, mi, s, sign, oh, om, y, gap, pad in parts:
        day = f"{d:02d}" if pad else str(d)
        texts.append(f"{wd}{gap}{mon} {day} {h:02d}:{mi:02d}:{s:02d} {sign}{oh:02d}{om:02d}{gap}{y}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["p"] for r in df.select(parse_post_time(F.col("t")).alias("p")).collect()]
    for text, value in zip(texts, got):
        expected = brute.parse_time(text)
        assert (value.replace(tzinfo=UTC) if value else None) == expected, text


@SETTINGS
@given(
    lat=st.floats(-89.9, 89.9),
    lon=st.floats(-180, 180),
    radius=st.floats(1, 6000),
    points=st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=40),
)
def test_cap_box_never_drops_a_point_within_the_radius(lat, lon, radius, points):
    from geopulse.functions.geometry import cap_box

    from . import brute

    (lat_lo, lat_hi), lon_ranges = cap_box(lat, lon, radius)
    for plat, plon in points + [(lat, lon)]:
        if brute.haversine(lat, lon, plat, plon) <= radius:
            assert lat_lo <= plat <= lat_hi
            if lon_ranges is not None:
                assert any(lo <= plon <= hi for lo, hi in lon_ranges)


def test_cap_box_on_points_near_the_edge():
    import math
    import random

    from geopulse.functions.geometry import cap_box

    from . import brute

    rng = random.Random(11)
    centres = [(0.0, 0.0), (39.0, -98.0), (85.0, 10.0), (-86.0, 170.0), (10.0, 179.5), (-20.0, -179.9), (60.0, 179.0)]
    for lat, lon in centres:
        for radius in (50.0, 800.0, 3000.0):
            (lat_lo, lat_hi), lon_ranges = cap_box(lat, lon, radius)
            step = math.degrees(radius / 6371.0088)
            for _ in range(3000):
                plat = max(-90.0, min(90.0, lat + rng.uniform(-1.2, 1.2) * step))
                plon = (lon + rng.uniform(-3, 3) * step / max(math.cos(math.radians(lat)), 0.05) + 180) % 360 - 180
                if brute.haversine(lat, lon, plat, plon) <= radius:
                    assert lat_lo <= plat <= lat_hi, (lat, lon, radius, plat, plon)
                    if lon_ranges is not None:
                        assert any(lo <= plon <= hi for lo, hi in lon_ranges), (lat, lon, radius, plat, plon)
