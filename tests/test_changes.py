"""Neighbours across cuts, deletions and co-occurrence, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from geopulse.operators import changes, facets, spatial
from geopulse.operators.ranking import with_previous
from geopulse.operators.store import deleted_ids, remove_deleted
from geopulse.sources.tables import DOCUMENT_SCHEMA

from . import brute

START = dt.datetime(2024, 3, 31, 23, 50, tzinfo=dt.timezone.utc)


def documents(spark, rows: list[dict]):
    base = {"user_name": "u", "created_at": START, "text": "", "latitude": 0.0, "longitude": 0.0, "city": "c", "country_code": "x", "country": "X"}
    return spark.createDataFrame([tuple((base | {"id": str(i)} | row)[c] for c in DOCUMENT_SCHEMA.names) for i, row in enumerate(rows)], DOCUMENT_SCHEMA)


@pytest.mark.parametrize("partitions", [1, 7, 40])
def test_previous_rows_across_partitions(spark, partitions):
    rows = spark.range(500).select((F.col("id") * 7919 % 500).alias("k"), F.lit("v").alias("v"))
    got = with_previous(rows, ["k"], ["k"], partitions=partitions).select("k", "previous.k").collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == [(0, None), *((k, k - 1) for k in range(1, 500))]


def test_moves_of_a_dominant_account(spark):
    rng = random.Random(1)
    rows = [
        {"user_name": "busy" if i % 2 else f"u{i % 30}", "country_code": rng.choice(["a", "b", "B", "c"]), "created_at": START + dt.timedelta(seconds=rng.randrange(300))}
        for i in range(1500)
    ]
    moves, authors = Counter(), set()
    by_author: dict = {}
    for i, row in enumerate(rows):
        by_author.setdefault(row["user_name"], []).append((row["created_at"], str(i), row["country_code"]))
    for name, posts in by_author.items():
        codes = [code for *_, code in sorted(posts)]
        for pair in zip(codes, codes[1:]):
            if pair[0] != pair[1]:
                moves[pair] += 1
                authors.add((pair, name))
    per_pair = Counter(pair for pair, _ in authors)
    got = changes.country_moves(documents(spark, rows).repartition(6)).collect()
    assert {(r["from_code"], r["to_code"]): (r["moves"], r["authors"]) for r in got} == {p: (n, per_pair[p]) for p, n in moves.items()}
    for code in "abBc":
        into, out = (sum(r["moves"] for r in got if r[side] == code) for side in ("to_code", "from_code"))
        assert abs(into - out) <= len(by_author)
    assert changes.country_moves(documents(spark, [])).count() == 0


@pytest.mark.parametrize("silence", [0, 1, 90, 3600])
def test_outages_equal_a_walk_through_all_times(spark, silence):
    rng = random.Random(silence)
    times = [START]
    for _ in range(400):
        times.append(times[-1] + dt.timedelta(seconds=rng.choice([0, 0.000001, 1, 30, 90, 90.000001, 4000])))
    feed = spark.createDataFrame([(None, t) for t in [*times, *times[:50]]], "value string, received_at timestamp").repartition(5)
    got = changes.feed_outages(feed, dt.timedelta(seconds=silence)).collect()
    distinct = sorted(set(times))
    expected = [(a, b) for a, b in zip(distinct, distinct[1:]) if (b - a).total_seconds() > silence]
    utc = dt.timezone.utc
    assert sorted((r["silent_from"].replace(tzinfo=utc), r["silent_to"].replace(tzinfo=utc)) for r in got) == expected
    assert all(r["seconds"] == pytest.approx((r["silent_to"] - r["silent_from"]).total_seconds()) for r in got)
    assert changes.feed_outages(feed.limit(1)).count() == changes.feed_outages(feed.limit(0)).count() == 0


def test_drift_skips_versions_that_do_not_count(spark):
    def ring(west, south, east, north):
        return [(west, south), (east, north), (west, north), (west, south)]

    box = ring(0.0, 0.0, 2.0, 2.0)
    rows = [
        (1, 7, box, 1),
        (2, 7, [(0.0, 0.0), (9.0, 9.0)], 2),
        (3, 7, [(500.0, 0.0)] * 3, 3),
        (4, 7, [(1.0, None)] * 3, 4),
        (5, 7, None, 5),
        (6, 7, box[::-1], 6),
        (8, 7, ring(-1.0, -1.0, 3.0, 3.0), 7),
        (7, 7, ring(0.0, 0.0, 4.0, 2.0), 7),
        (9, 8, ring(50.0, 0.0, 54.0, 2.0), 1),
    ]
    rows = [(v, p, r, START + dt.timedelta(days=d)) for v, p, r, d in rows]
    table = spark.createDataFrame(rows, "version_id long, place_id long, ring array<struct<lon: double, lat: double>>, published_at timestamp")
    km = round(brute.haversine(1, 1, 1, 2), 3)
    assert sorted(map(tuple, changes.place_box_drift(table).collect())) == [(7, 7, 6, km), (8, 7, 7, km)]


def test_deleted_posts_stay_out_whatever_the_order(spark):
    def notice(value: object) -> bytes:
        return json.dumps({"delete": {"status": {"id_str": value, "id": 1}}}).encode()

    payloads = [notice("1"), notice("1"), notice(2), notice("99"), notice(None), notice("3")[:-1], b"\xff" + notice("3"), None, b"", b'{"delete": "4"}']
    payloads += [b'{"limit": {"track": 5}}', b'{"\\u0064elete": {"status": {"id_str": "5"}}}', b'{"text": "delete", "id_str": "6"}', b'[{"delete": {"status": {"id_str": "6"}}}]']
    messages = spark.createDataFrame([(i, p and bytearray(p)) for i, p in enumerate(payloads)], "seq long, value binary")
    assert sorted(r["id"] for r in deleted_ids(messages).collect()) == ["1", "5", "99"]
    docs = documents(spark, [{}] * 8)
    left = remove_deleted(docs, messages)
    assert sorted(r["id"] for r in left.collect()) == ["0", "2", "3", "4", "6", "7"]
    assert remove_deleted(left, messages).exceptAll(left).count() == left.exceptAll(remove_deleted(left, messages)).count() == 0


def test_tag_pairs_equal_brute_force(spark):
    texts = ["#B #a #b #A", "#a#b", "#a #c", "(#é) #E #a", "no tags", "", "#b #c #a #c", "x#a #c"]
    found = [sorted(set(brute.tags(t))) for t in texts]
    single = Counter(tag for tags in found for tag in tags)
    both = Counter(pair for tags in found for pair in combinations(tags, 2))
    got = facets.hashtag_pairs(documents(spark, [{"text": t} for t in texts])).collect()
    expected = {(a, b, n, single[a], single[b], n / (single[a] + single[b] - n)) for (a, b), n in both.items()}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_tiles_of_every_level_add_up(spark):
    rng = random.Random(3)
    points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(300)]
    points += [(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (-89.9999999, 0.0), (91.0, 0.0), (0.0, 181.0), (float("nan"), 0.0)]
    docs = documents(spark, [{"latitude": a, "longitude": b} for a, b in points])
    tiles = {(r["zoom"], r["x"], r["y"]): r["n"] for r in spatial.map_tile_counts(docs, range(6)).collect()}
    assert tiles[0, 0, 0] == 304
    for (zoom, x, y), n in tiles.items():
        assert 0 <= x < 2**zoom and 0 <= y < 2**zoom
        if zoom < 5:
            assert n == sum(tiles.get((zoom + 1, 2 * x + i, 2 * y + j), 0) for i in (0, 1) for j in (0, 1))
    corners = {(z, *place) for z in range(6) for place in ((2**z - 1, 0), (0, 2**z - 1), (2**z // 2, 2**z // 2))}
    assert corners <= set(tiles)
