"""Physical plans: no pairing of whole tables, no Python evaluation, filters reach the scan."""

from __future__ import annotations

import os

import pytest

from roadlens.plans.catalog import JOBS

PAIRING = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
# The full station x location product is this query's defined output.
FULL_PRODUCT = {"station_city_distances"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in JOBS if not n.startswith("stream_")))
def test_no_pairing_and_no_python(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, os.path.join(data_dir, "sf0.001")))
    assert not [p for p in PYTHON if p in plan]
    if name not in FULL_PRODUCT:
        assert not [p for p in PAIRING if p in plan]


def test_reading_scan_is_pruned_and_filtered(spark, data_dir):
    df = JOBS["station_metrics"](spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(sensor_name,60MIN)" in plan
    assert "ReadSchema: struct<station_id:bigint,sensor_name:string,sensor_value:double,measured_time:timestamp>" in plan


def test_newest_weather_batch_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(JOBS["latest_weather_snapshot"](spark, os.path.join(data_dir, "sf0.001")))
    assert "EqualTo(ingest_timestamp" in plan


def test_quality_jobs_scan_the_readings_as_often_as_needed(spark, data_dir):
    from roadlens.plans.catalog import JOBS

    for name, scans in (("deduplicate_readings", 1), ("split_time_groups", 2)):
        plan = JOBS[name](spark, f"{data_dir}/sf0.001")._jdf.queryExecution().sparkPlan().toString()
        assert plan.count("FileScan parquet") == scans, name
