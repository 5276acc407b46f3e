"""Exports and rewrites read back exactly."""

from __future__ import annotations

import datetime as dt
import json
import os

from geopulse.plans import streams
from geopulse.sources.tables import read_table

UTC = dt.timezone.utc


def test_json_export_parses_back_to_the_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = {r["id"]: r for r in read_table(spark, folder, "geo_documents").collect()}
    exported = streams.document_json_export(spark, folder).collect()
    assert len(exported) == len(rows)
    for r in exported:
        obj = json.loads(r["json"])
        assert set(obj) == {"id", "user_name", "created_at", "text", "latitude", "longitude", "city", "country_code", "country"}
        src = rows[r["id"]]
        assert obj["created_at"] == src["created_at"].strftime("%Y-%m-%dT%H:%M:%SZ")
        for c in ("id", "user_name", "text", "latitude", "longitude", "city", "country_code", "country"):
            assert obj[c] == src[c]
