"""Spatial, approximate and streaming jobs against brute force and laws."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from geopulse.config import DEFAULT_NOW
from geopulse.plans import panels, reports, streams

from . import brute
from .compare import diff

SAMPLES = ["sf0.01", "odd"]
UTC = dt.timezone.utc


def table(spark, data_root, sample, name):
    return spark.read.parquet(os.path.join(data_root, sample, f"{name}.parquet")).collect()


def ring_of(area):
    return [(v["lon"], v["lat"]) for v in area["vertices"]]


@pytest.mark.parametrize("sample", SAMPLES)
def test_area_queries(spark, data_root, sample):
    docs = table(spark, data_root, sample, "geo_documents")
    areas = table(spark, data_root, sample, "areas")
    folder = os.path.join(data_root, sample)
    counts = []
    for a in areas:
        ring = ring_of(a)
        counts.append((a["area_id"], a["name"], sum(brute.in_polygon(d["longitude"], d["latitude"], ring) for d in docs)))
    assert not diff(reports.area_post_counts(spark, folder).collect(), counts)

    area = next(a for a in areas if a["area_id"] == 1000)
    inside = [d for d in docs if brute.in_polygon(d["longitude"], d["latitude"], ring_of(area))]
    assert not diff(reports.points_in_polygon(spark, folder).collect(), [(d["id"], d["latitude"], d["longitude"]) for d in inside])

    start = DEFAULT_NOW - dt.timedelta(days=30)
    end = DEFAULT_NOW + dt.timedelta(days=1)
    buckets = Counter()
    for d in inside:
        t = d["created_at"].replace(tzinfo=UTC)
        if start <= t < end:
            buckets[int((t - start).total_seconds() // 43200)] += 1
    expected = [(start + dt.timedelta(hours=12 * k), buckets.get(k, 0)) for k in range(62)]
    assert not diff(reports.area_time_histogram(spark, folder).collect(), expected)


@pytest.mark.parametrize("sample", SAMPLES)
def test_approx_distinct_posters_within_bounds(spark, data_root, sample):
    docs = table(spark, data_root, sample, "geo_documents")
    lo, hi = DEFAULT_NOW - dt.timedelta(days=30), DEFAULT_NOW + dt.timedelta(days=1)
    users, n = {}, Counter()
    for d in docs:
        t = d["created_at"].replace(tzinfo=UTC)
        if lo <= t <= hi and d["country_code"] is not None:
            users.setdefault(d["country_code"], set()).add(d["user_name"])
            n[d["country_code"]] += 1
    got = panels.approx_distinct_posters(spark, os.path.join(data_root, sample)).collect()
    assert {r["country_code"] for r in got} == set(n)
    for r in got:
        exact = len({u for u in users[r["country_code"]] if u is not None})
        assert r["n"] == n[r["country_code"]]
        assert 1 <= r["users"] <= r["n"]
        assert abs(r["users"] - exact) <= 0.05 * exact + 1e-9


def test_shuffle_is_stable_and_seeded(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    a = panels.shuffle_documents(spark, folder, seed=7, k=None).collect()
    again = panels.shuffle_documents(spark, folder, seed=7, k=None).collect()
    assert [(r["pos"], r["id"]) for r in a] == [(r["pos"], r["id"]) for r in again]
    assert sorted(r["pos"] for r in a) == list(range(1, len(a) + 1))
    order = [r["id"] for r in sorted(a, key=lambda r: r["pos"])]
    top = panels.shuffle_documents(spark, folder, seed=7, k=100).collect()
    assert [r["id"] for r in sorted(top, key=lambda r: r["pos"])] == order[:100]
    other = panels.shuffle_documents(spark, folder, seed=8, k=100).collect()
    assert {r["id"] for r in other} != {r["id"] for r in top}
    # Removing rows never reorders the rest.
    docs = spark.read.parquet(os.path.join(folder, "geo_documents.parquet"))
    from geopulse.operators.ordering import shuffle_documents

    fewer = shuffle_documents(docs.filter("country_code <> 'US'"), seed=7, k=None).collect()
    kept = [i for i in order if i in {r["id"] for r in fewer}]
    assert [r["id"] for r in sorted(fewer, key=lambda r: r["pos"])] == kept


@pytest.mark.parametrize("sample", SAMPLES)
def test_basic_documents_keep_every_message_with_an_id(spark, data_root, sample):
    import json

    rows = table(spark, data_root, sample, "topic_messages")
    expected = []
    for r in rows:
        if r["value"] is None:
            continue
        try:
            o = json.loads(bytes(r["value"]).decode("utf-8"))
        except Exception:
            continue
        if not isinstance(o, dict) or o.get("id_str") is None:
            continue

        def text(v):
            return v if v is None or isinstance(v, str) else json.dumps(v)

        user = o.get("user")
        name = text(user.get("screen_name")) if isinstance(user, dict) else None
        expected.append((text(o.get("created_at")), text(o["id_str"]), text(o.get("text")), name, 33.704538, -118.668404))
    got = streams.index_basic_documents(spark, os.path.join(data_root, sample)).collect()
    assert not diff(got, expected)


@pytest.mark.parametrize("sample", SAMPLES)
def test_area_daily_counts(spark, data_root, sample):
    docs = table(spark, data_root, sample, "geo_documents")
    areas = table(spark, data_root, sample, "areas")
    expected = Counter()
    for a in areas:
        ring = ring_of(a)
        for d in docs:
            if brute.in_polygon(d["longitude"], d["latitude"], ring):
                expected[(a["area_id"], a["name"], d["created_at"].replace(tzinfo=UTC).date())] += 1
    got = reports.area_daily_counts(spark, os.path.join(data_root, sample)).collect()
    assert not diff(got, [(*k, n) for k, n in expected.items()])


def test_long_rings_use_the_array_test(spark):
    import math

    from geopulse.operators.spatial import polygon_filter

    # A made-up 200-vertex circle of radius 1 degree around (10, 10), and
    # points inside, outside and on a vertex.
    ring = [(10 + math.cos(2 * math.pi * i / 200), 10 + math.sin(2 * math.pi * i / 200)) for i in range(200)]
    pts = [("in", 10.0, 10.0), ("out", 10.0, 11.5), ("vertex", ring[7][1], ring[7][0])]
    docs = spark.createDataFrame(pts, "id string, latitude double, longitude double")
    got = sorted(r["id"] for r in polygon_filter(docs, ring).collect())
    expected = sorted(i for i, lat, lon in pts if brute.in_polygon(lon, lat, ring))
    assert got == expected == ["in", "vertex"]
