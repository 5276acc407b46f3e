"""Topic, feed and store jobs against plain-Python restatements of their rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter, defaultdict

import pytest

from geopulse.plans import reports, streams

from . import brute
from .compare import diff, norm

SAMPLES = ["sf0.01", "odd"]
UTC = dt.timezone.utc
COMPARED = ["user_name", "created_at", "text", "latitude", "longitude", "city", "country_code", "country"]
DOC_COLS = ["id"] + COMPARED


@pytest.fixture(scope="module")
def topic(spark, data_root):
    out = {}
    for s in SAMPLES:
        rows = spark.read.parquet(os.path.join(data_root, s, "topic_messages.parquet")).collect()
        checked = []
        for r in rows:
            value = bytes(r["value"]) if r["value"] is not None else None
            doc, why = brute.check(value)
            checked.append((r, value, doc, why))
        out[s] = checked
    return out


def folder(data_root, sample):
    return os.path.join(data_root, sample)


def ts(t):
    return t.replace(tzinfo=UTC) if t.tzinfo is None else t


def latest_docs(checked, base=()):
    best = {}
    for row in base:
        best[row["id"]] = (-math.inf, {c: row[c] for c in DOC_COLS})
    for r, _, doc, why in checked:
        if why is None and (doc["id"] not in best or r["seq"] > best[doc["id"]][0]):
            best[doc["id"]] = (r["seq"], doc)
    return {k: v[1] for k, v in best.items()}


def doc_tuple(d):
    return tuple(d[c] for c in DOC_COLS)


@pytest.mark.parametrize("sample", SAMPLES)
def test_index_stage_counts(spark, data_root, topic, sample):
    checked = topic[sample]
    expected = Counter()
    expected["messages"] = len(checked)
    expected["valid"] = sum(1 for c in checked if c[3] is None)
    for c in checked:
        if c[3] is not None:
            expected[f"rejected:{c[3]}"] += 1
    expected["documents"] = len({c[2]["id"] for c in checked if c[3] is None})
    got = {r["stage"]: r["n"] for r in reports.index_stage_counts(spark, folder(data_root, sample)).collect()}
    assert got == dict(expected)
    assert got["valid"] + sum(v for k, v in got.items() if k.startswith("rejected:")) == got["messages"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_reject_report_and_daily(spark, data_root, topic, sample):
    checked = topic[sample]
    expected = [
        (r["seq"], v.decode("utf-8", "replace") if v is not None else None, why) for r, v, _, why in checked if why
    ]
    got = reports.reject_report(spark, folder(data_root, sample)).collect()
    assert not diff(got, expected)
    daily = Counter((ts(r["timestamp"]).astimezone(UTC).date(), why) for r, _, _, why in checked if why)
    got_daily = reports.reject_reasons_daily(spark, folder(data_root, sample)).collect()
    assert not diff(got_daily, [(d, w, n) for (d, w), n in daily.items()])


@pytest.mark.parametrize("sample", SAMPLES)
def test_index_geo_documents_stream(spark, data_root, topic, sample):
    expected = [doc_tuple(d) for d in latest_docs(topic[sample]).values()]
    got = streams.index_geo_documents(spark, folder(data_root, sample)).collect()
    assert not diff(got, expected)


@pytest.mark.parametrize("sample", SAMPLES)
def test_merge_compact_and_changes(spark, data_root, topic, sample):
    base = spark.read.parquet(os.path.join(data_root, sample, "geo_documents.parquet")).collect()
    merged = latest_docs(topic[sample], base)
    expected = [doc_tuple(d) for d in merged.values()]
    got = streams.merge_topic_into_store(spark, folder(data_root, sample)).collect()
    assert not diff(got, expected)

    compacted = streams.compact_store(spark, folder(data_root, sample))
    rows = compacted.collect()
    assert not diff([tuple(r)[:-1] for r in rows], expected)
    assert all(r["day"] == ts(r["created_at"]).astimezone(UTC).date() for r in rows)

    before = {r["id"]: r for r in base}
    changes = []
    for i, d in merged.items():
        if i not in before:
            changes.append((i, "insert", None))
            continue
        changed = [c for c in COMPARED if norm(d[c], None) != norm(before[i][c], None)]
        if changed:
            changes.append((i, "update", changed))
    got_changes = streams.merge_changes(spark, folder(data_root, sample)).collect()
    assert not diff(got_changes, changes)


@pytest.mark.parametrize("sample", SAMPLES)
def test_duplicate_and_version_changes(spark, data_root, topic, sample):
    by_id = defaultdict(list)
    for r, v, doc, why in topic[sample]:
        try:
            o = json.loads(v.decode("utf-8")) if v is not None else None
        except Exception:
            o = None
        if isinstance(o, dict) and o.get("id_str") is not None:
            key = o["id_str"] if isinstance(o["id_str"], str) else json.dumps(o["id_str"])
            by_id[key].append((r["seq"], v, why is None))
    expected = []
    for k, msgs in by_id.items():
        if len(msgs) < 2:
            continue
        payloads = Counter(m[1] for m in msgs)
        expected.append(
            (k, len(msgs), sum(m[2] for m in msgs), len(msgs) - len(payloads), min(m[0] for m in msgs), max(m[0] for m in msgs))
        )
    got = reports.duplicate_versions(spark, folder(data_root, sample)).collect()
    assert not diff(got, expected)

    versions = defaultdict(list)
    for r, _, doc, why in topic[sample]:
        if why is None:
            versions[doc["id"]].append((r["seq"], doc))
    exp_changes = []
    for k, vs in versions.items():
        if len(vs) >= 2:
            vs.sort(key=lambda x: x[0])
            first, last = vs[0][1], vs[-1][1]
            exp_changes.append((k, len(vs), [c for c in COMPARED if first[c] != last[c]]))
    got_changes = reports.version_changes(spark, folder(data_root, sample)).collect()
    assert not diff(got_changes, exp_changes)


@pytest.mark.parametrize("sample", SAMPLES)
def test_lags(spark, data_root, topic, sample):
    lags = []
    for r, _, doc, why in topic[sample]:
        if why is None:
            lags.append((r, doc, (ts(r["timestamp"]) - doc["created_at"]).total_seconds()))
    classes = Counter()
    for _, _, lag in lags:
        name = (
            "negative" if lag < 0 else "under_1m" if lag < 60 else "under_1h" if lag < 3600 else "under_1d" if lag < 86400 else "day_or_more"
        )
        classes[name] += 1
    got = {r["lag_class"]: r["n"] for r in reports.arrival_lag_buckets(spark, folder(data_root, sample)).collect()}
    assert got == {k: classes.get(k, 0) for k in ("negative", "under_1m", "under_1h", "under_1d", "day_or_more")}

    late = []
    for r, doc, _ in lags:
        created = doc["created_at"]
        half = dt.datetime(created.year, created.month, created.day, 0 if created.hour < 12 else 12, tzinfo=UTC)
        end = half + dt.timedelta(hours=12)
        secs = (ts(r["timestamp"]) - end - dt.timedelta(hours=1)).total_seconds()
        if secs > 0:
            late.append((r["seq"], doc["id"], created, ts(r["timestamp"]), secs))
    got_late = reports.late_arrivals(spark, folder(data_root, sample)).collect()
    assert not diff(got_late, late)

    per_day = defaultdict(list)
    for r, _, lag in lags:
        per_day[ts(r["timestamp"]).astimezone(UTC).date()].append(lag)
    for row in reports.arrival_lag_quantiles(spark, folder(data_root, sample)).collect():
        values = sorted(per_day[row["day"]])
        n = len(values)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def feed_lines(spark, data_root, sample):
    return spark.read.parquet(os.path.join(data_root, sample, "feed_lines.parquet")).collect()


def parse_line(value):
    try:
        o = json.loads(value)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def geotagged(o):
    return isinstance(o.get("place"), dict) and len(o["place"]) > 0


@pytest.mark.parametrize("sample", SAMPLES)
def test_feed_reports(spark, data_root, sample):
    lines = feed_lines(spark, data_root, sample)
    parsed = [(r, parse_line(r["value"])) for r in lines]
    accepted = [
        (r["value"].encode("utf-8"), r["received_at"])
        for r, o in parsed
        if o is not None and o.get("lang") == "en" and brute.has_tracked(as_text(o.get("text"))) and geotagged(o)
    ]
    assert not diff(streams.collect_feed(spark, folder(data_root, sample)).collect(), accepted)

    posts = [o for _, o in parsed if o is not None and o.get("id_str") is not None]
    english = [o for o in posts if o.get("lang") == "en"]
    tracked = [o for o in english if brute.has_tracked(as_text(o.get("text")))]
    tagged = [o for o in tracked if geotagged(o)]
    funnel = {"lines": len(lines), "posts": len(posts), "english": len(english), "tracked": len(tracked), "geotagged": len(tagged)}
    got = {r["stage"]: r["n"] for r in reports.feed_filter_funnel(spark, folder(data_root, sample)).collect()}
    assert got == funnel

    mix = defaultdict(lambda: [0, 0, 0])
    for _, o in parsed:
        if o is None:
            continue
        m = mix[as_text(o.get("lang"))]
        m[0] += 1
        m[1] += brute.has_tracked(as_text(o.get("text")))
        m[2] += geotagged(o)
    got_mix = reports.feed_language_mix(spark, folder(data_root, sample)).collect()
    assert not diff(got_mix, [(k, *v) for k, v in mix.items()])

    by_id = defaultdict(list)
    for r, o in parsed:
        if o is not None and o.get("id_str") is not None:
            by_id[as_text(o["id_str"])].append(r)
    resend = []
    for k, rs in by_id.items():
        if len(rs) >= 2:
            pairs = {(r["value"], r["received_at"]) for r in rs}
            resend.append(
                (k, len(rs), len({r["value"] for r in rs}), len(rs) - len(pairs), min(r["received_at"] for r in rs), max(r["received_at"] for r in rs))
            )
    got_resend = reports.feed_resend_counts(spark, folder(data_root, sample)).collect()
    assert not diff(got_resend, resend)


@pytest.mark.parametrize("sample", SAMPLES)
def test_place_boxes_ranked(spark, data_root, topic, sample):
    latest = {}
    for r, v, doc, why in topic[sample]:
        if why is None:
            ring = json.loads(v.decode("utf-8"))["place"]["bounding_box"]["coordinates"][0]
            if doc["city"] not in latest or r["seq"] > latest[doc["city"]][0]:
                lons = [c[0] for c in ring]
                lats = [c[1] for c in ring]
                latest[doc["city"]] = (r["seq"], (min(lons), min(lats), max(lons), max(lats)))
    q = (-100.0, 30.0, -80.0, 45.0)
    qa = (q[2] - q[0]) * (q[3] - q[1])
    scored = []
    for name, (_, (w, s, e, n)) in latest.items():
        if w <= q[2] and e >= q[0] and s <= q[3] and n >= q[1]:
            inter = max(0.0, min(e, q[2]) - max(w, q[0])) * max(0.0, min(n, q[3]) - max(s, q[1]))
            union = (e - w) * (n - s) + qa - inter
            scored.append((name, w, s, e, n, inter / union if union else None))
    scored.sort(key=lambda x: (-x[5], x[0]))
    expected = [(*row, i + 1) for i, row in enumerate(scored)]
    got = reports.rank_box_overlap(spark, folder(data_root, sample)).collect()
    assert not diff(got, expected)
