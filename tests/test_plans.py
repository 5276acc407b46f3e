"""Plan shape: built-in expressions only, filters at the scan, one parse per payload."""

from __future__ import annotations

import os

import pytest

from geopulse.operators.ingest import check_messages
from geopulse.operators.ingest import valid_documents
from geopulse.operators.store import newest_versions, upsert
from geopulse.plans import panels, reports, streams
from geopulse.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        panels.dashboard_snapshot,
        panels.time_histogram,
        panels.country_facet,
        panels.sort_alpha_only,
        reports.index_stage_counts,
        reports.area_post_counts,
        reports.feed_filter_funnel,
        reports.saved_query_counts,
        streams.merge_changes,
    ],
)
def test_batch_jobs_stay_in_the_jvm(spark, data_root, job):
    plan = executed(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_time_filter_reaches_the_scan(spark, data_root):
    plan = executed(panels.total_hits(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_polygon_box_reaches_the_scan(spark, data_root):
    plan = executed(reports.points_in_polygon(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(longitude" in plan and "LessThanOrEqual(latitude" in plan


def test_projection_prunes_columns(spark, data_root):
    plan = executed(panels.country_map_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<created_at:timestamp,country_code:string>" in plan


def test_each_payload_is_parsed_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    newest = newest_versions(valid_documents(check_messages(read_table(spark, folder, "topic_messages"))))
    assert optimized(newest).count("from_json(") == 1
    checked = check_messages(read_table(spark, folder, "topic_messages")).filter("error is null").select("id")
    assert optimized(checked).count("from_json(") == 1


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_no_batch_job_pairs_rows_or_calls_python(spark, data_root):
    import inspect

    batch_jobs = {}
    for module in (panels, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                batch_jobs[name] = fn
    for name in ("merge_changes", "merged_top_countries", "replay_topic_from_time"):
        batch_jobs[name] = getattr(streams, name)
    folder = os.path.join(data_root, "sf0.001")
    offending = []
    for name, job in sorted(batch_jobs.items()):
        plan = executed(job(spark, folder))
        offending += [(name, node) for node in FORBIDDEN if node in plan]
    assert not offending


def test_a_small_upsert_does_not_shuffle_the_store(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    base = read_table(spark, folder, "geo_documents")
    few = newest_versions(valid_documents(check_messages(read_table(spark, folder, "topic_messages")))).limit(20)
    merged = upsert(base, few)
    merged.collect()
    plan = executed(merged)
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "SortMergeJoin" not in plan.split("Final Plan")[-1].split("Initial Plan")[0]


def test_distance_box_reaches_the_scan(spark, data_root):
    plan = executed(reports.nearest_posts(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThanOrEqual(latitude" in plan and "GreaterThanOrEqual(longitude" in plan


def test_a_post_time_is_built_once_per_message(spark):
    checked = check_messages(spark.createDataFrame([(b"{}",)], "value binary"))
    assert optimized(checked).count("make_timestamp(") == 1
