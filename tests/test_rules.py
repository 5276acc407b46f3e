"""Hand-built posts with odd cases, checked against hand-computed answers.

All posts, names and places below are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
import json

import pytest

from geopulse.operators import facets
from geopulse.operators.dashboard import dashboard_snapshot
from geopulse.operators.feed import accept_lines
from geopulse.operators.ingest import check_messages, latest_per_key, valid_documents
from geopulse.operators.store import merge_documents
from geopulse.sources.tables import DOCUMENT_SCHEMA, TOPIC_SCHEMA

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 4, 8, 9, 40, 47, tzinfo=UTC)

BASE = {
    "created_at": "Wed Apr 22 09:40:47 +0000 2020",
    "id_str": "1001",
    "text": "Quiet streets today #StayHome",
    "lang": "en",
    "user": {"screen_name": "user_1"},
    "place": {
        "full_name": "Sample City, CA",
        "country_code": "US",
        "country": "United States",
        "bounding_box": {"coordinates": [[[-119.0, 33.5], [-119.0, 34.5], [-118.0, 34.5], [-118.0, 33.5]]]},
    },
}


def post(**changes):
    p = copy.deepcopy(BASE)
    for key, value in changes.items():
        target = p
        *path, last = key.split("__")
        for k in path:
            target = target[k]
        if value is KeyError:
            target.pop(last, None)
        else:
            target[last] = value
    return json.dumps(p)


def messages(spark, payloads):
    rows = [
        (i, "posts", 0, i, dt.datetime(2024, 4, 1, tzinfo=UTC), None, None if p is None else p.encode("utf-8"))
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def checked(spark, payloads):
    return check_messages(messages(spark, payloads)).orderBy("seq").collect()


def test_base_post_becomes_a_document(spark):
    (row,) = checked(spark, [post()])
    assert row["error"] is None
    assert row["id"] == "1001" and row["user_name"] == "user_1" and row["city"] == "Sample City, CA"
    assert row["created_at"].replace(tzinfo=UTC) == dt.datetime(2020, 4, 22, 9, 40, 47, tzinfo=UTC)
    assert (row["latitude"], row["longitude"]) == (34.0, -118.5)


@pytest.mark.parametrize(
    "payload, reason",
    [
        ('{"id_str":', "malformed_json"),
        ("", "malformed_json"),
        (None, "malformed_json"),
        ("[1, 2]", "malformed_json"),
        ("null", "malformed_json"),
        (post(user="someone"), "malformed_json"),
        (post(place__bounding_box__coordinates=[[["1", "2"], ["3", "4"], ["5", "6"]]]), "malformed_json"),
        (post(created_at="not a date"), "bad_created_at"),
        (post(created_at="Sun Feb 30 09:40:47 +0000 2020"), "bad_created_at"),
        (post(created_at="Xxx Apr 22 09:40:47 +0000 2020"), "bad_created_at"),
        (post(created_at="2020-04-22T09:40:47Z"), "bad_created_at"),
        (post(created_at=""), "bad_created_at"),
        (post(created_at="Wed Apr 22 09:40:60 +0000 2020"), "bad_created_at"),
        (post(place=None), "bad_bounding_box"),
        (post(place={"id": "x"}), "bad_bounding_box"),
        (post(place__bounding_box=None), "bad_bounding_box"),
        (post(place__bounding_box__coordinates=[[[1.0, 2.0], [3.0, 4.0]]]), "bad_bounding_box"),
        ('{"delete": {"status": {"id_str": "5"}}}', "bad_bounding_box"),
        (post(user=KeyError), "missing:user_name"),
        (post(id_str=None), "missing:id"),
        (post(created_at=None), "missing:created_at"),
        (post(text=None), "missing:text"),
        (post(place__full_name=None), "missing:city"),
        (post(place__country=KeyError), "missing:country"),
        (post(text=""), None),
        (post(created_at="tue APR 22 09:40:47 +0000 2020"), None),
        (post(created_at="Fri Apr  2 09:40:47 +0000 2021"), None),
    ],
)
def test_reject_reasons(spark, payload, reason):
    (row,) = checked(spark, [payload])
    assert row["error"] == reason


def test_offsets_convert_to_utc(spark):
    (row,) = checked(spark, [post(created_at="Wed Apr 22 09:40:47 +0530 2020")])
    assert row["created_at"].replace(tzinfo=UTC) == dt.datetime(2020, 4, 22, 4, 10, 47, tzinfo=UTC)
    (row,) = checked(spark, [post(created_at="Tue Mar 05 14:15:48 -0400 2024")])
    assert row["created_at"].replace(tzinfo=UTC) == dt.datetime(2024, 3, 5, 18, 15, 48, tzinfo=UTC)


def test_corner_rule(spark):
    sw_se_ne_nw = [[[-119.0, 33.5], [-118.0, 33.5], [-118.0, 34.5], [-119.0, 34.5]]]
    across = [[[179.0, -17.0], [179.0, -16.0], [-179.0, -16.0], [-179.0, -17.0]]]
    a, b = checked(
        spark,
        [post(place__bounding_box__coordinates=sw_se_ne_nw), post(place__bounding_box__coordinates=across)],
    )
    assert a["latitude"] == 33.5
    assert b["longitude"] == 0.0


def test_later_valid_version_replaces_the_whole_row_and_invalid_replaces_nothing(spark):
    payloads = [post(), post(place__country="Canada"), post(place=None)]
    docs = latest_per_key(valid_documents(check_messages(messages(spark, payloads))), "id", "seq").collect()
    assert [(d["id"], d["country"]) for d in docs] == [("1001", "Canada")]


def test_merge_is_idempotent(spark):
    base = spark.createDataFrame([], DOCUMENT_SCHEMA)
    msgs = messages(spark, [post(), post(id_str="1002"), post(place__country="Canada")])
    once = merge_documents(base, msgs)
    twice = merge_documents(once, msgs)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize(
    "text, kept",
    [
        ("#COVID19!", True),
        ("(#StayHome)", True),
        ("two tags #covid #corona", True),
        ("#coronation", False),
        ("covid", False),
        ("a#covid", False),
        ("#covid_19", False),
        ("＃covid19", False),
        ("#covid19vaccine", False),
    ],
)
def test_collector_hashtags(spark, text, kept):
    feed = spark.createDataFrame([(post(text=text), dt.datetime(2024, 4, 1))], "value string, received_at timestamp")
    assert (accept_lines(feed).count() == 1) is kept


@pytest.mark.parametrize(
    "change, kept",
    [({}, True), ({"lang": "es"}, False), ({"lang": None}, False), ({"lang": "EN"}, False),
     ({"place": None}, False), ({"place": {}}, False), ({"place": KeyError}, False), ({"place": {"id": "x"}}, True)],
)
def test_collector_language_and_place(spark, change, kept):
    feed = spark.createDataFrame([(post(**change), dt.datetime(2024, 4, 1))], "value string, received_at timestamp")
    assert (accept_lines(feed).count() == 1) is kept


def docs_at(spark, times, countries=None):
    rows = [
        (str(i), f"user_{i}", t, "text", 0.0, 0.0, "City", "XX", (countries or ["Nowhere"] * len(times))[i])
        for i, t in enumerate(times)
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def test_ticker_with_one_recent_post(spark):
    docs = docs_at(spark, [NOW - dt.timedelta(minutes=1)])
    row = facets.ticker_change(docs, NOW).first()
    assert (row["current"], row["previous"], row["pct_change"]) == (1, 0, None)


def test_facet_counts_add_up_without_limit(spark):
    docs = docs_at(spark, [NOW] * 5, ["B", "A", "B", "Germany ", "Germany"])
    rows = facets.facet_counts(docs, ("country",), None).collect()
    assert sum(r["n"] for r in rows) == 5
    assert [(r["value"], r["n"], r["rank"]) for r in sorted(rows, key=lambda r: r["rank"])] == [
        ("B", 2, 1), ("A", 1, 2), ("Germany", 1, 3), ("Germany ", 1, 4)
    ]
