"""Every query with reference SQL returns what DuckDB returns for that SQL."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from geopulse.plans import panels, reports, streams

from .compare import diff
from .conftest import duck_views

SQL_DIR = Path(__file__).resolve().parents[1] / "geopulse" / "plans" / "sql"
JOBS = {}
for module in (panels, reports, streams):
    for name in dir(module):
        if not name.startswith("_"):
            JOBS.setdefault(name, getattr(module, name))

CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, name, sample):
    folder = os.path.join(data_root, sample)
    con = duck_views(folder)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    duck_rows = duck.fetchall()
    df = JOBS[name](spark, folder)
    assert df.columns == duck_cols
    problem = diff(df.collect(), duck_rows)
    assert not problem, problem
