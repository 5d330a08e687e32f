"""Checks for jobs whose result is not fixed to one exact answer: approximations, JSON text,
random ids, open layouts and streaming equivalents of batch jobs."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import duckdb
import pytest
from roadlens.operators.enrich import traffic_enriched
from roadlens.operators.report import congestion_report
from roadlens.plans import bronze, dashboards, gold, silver


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_quantiles_meet_the_rank_bound(spark, root):
    report = gold.congestion_report_job(spark, root)
    speeds = defaultdict(list)
    for r in report.select("region_name", "avg_speed_kmh").collect():
        speeds[r.region_name].append(float(r.avg_speed_kmh))
    for r in dashboards.approx_speed_quantiles_by_region_job(spark, root).collect():
        values = speeds[r.region_name]
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_approx_distinct_within_five_percent(spark, root):
    enriched = gold.traffic_enriched_job(spark, root)
    exact = defaultdict(set)
    counts = defaultdict(int)
    for r in enriched.filter("measured_time IS NOT NULL").select("region_name", "measured_time", "station_id").collect():
        key = (r.region_name, r.measured_time.date())
        exact[key].add(r.station_id)
        counts[key] += 1
    got = dashboards.approx_distinct_stations_by_region_day_job(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        key = (r.region_name, r.day)
        assert r.rows == counts[key]
        assert abs(r.approx_stations - len(exact[key])) <= 0.05 * len(exact[key])


def test_first_records_parse_to_the_first_array_element(spark, root):
    got = silver.first_record_check_job(spark, root).collect()
    con = duckdb.connect()
    expected = []
    for feed, table, key in (("traffic", "traffic_fetches", "stations"), ("stations", "station_fetches", "features")):
        for ingest_id, payload in con.execute(f"SELECT ingest_id, raw_payload FROM read_parquet('{root}/{table}.parquet')").fetchall():
            try:
                arr = json.loads(payload).get(key) if payload else None
            except (ValueError, AttributeError):
                arr = None
            first = arr[0] if isinstance(arr, list) and arr else None
            expected.append((feed, ingest_id, json.dumps(first, sort_keys=True) if first is not None else None))
    actual = [(r.feed, r.ingest_id, json.dumps(json.loads(r.first_record), sort_keys=True) if r.first_record else None) for r in got]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_landing_jobs_keep_bodies_and_fresh_ids(spark, root):
    responses = duckdb.connect().execute(f"SELECT * FROM read_parquet('{root}/api_responses.parquet')").df()
    for job, feed in ((bronze.land_traffic_feed_job, "traffic"), (bronze.land_station_feed_job, "stations")):
        rows = job(spark, root).collect()
        kept = responses[(responses.feed == feed) & (responses.status_code < 400)]
        newest = kept.run_started_at.max()
        bodies = sorted(kept[kept.run_started_at == newest].body.fillna(""))
        assert sorted(r.raw_payload or "" for r in rows) == bodies
        assert len({r.ingest_id for r in rows}) == len(rows)
    appended = bronze.land_traffic_feed_job(spark, root, mode="append").collect()
    assert len(appended) == len(responses[(responses.feed == "traffic") & (responses.status_code < 400)])


def test_marker_table_is_the_newest_mappable_rows(spark, root):
    markers = gold.marker_table_job(spark, root).collect()
    report = gold.congestion_report_job(spark, root).filter("latitude IS NOT NULL")
    ordered = report.orderBy(report.measured_time.desc_nulls_last(), report.station_id.asc()).limit(1000).collect()
    assert [(r.measured_time, r.station_id) for r in markers] == [(r.measured_time, r.station_id) for r in ordered]
    for m in markers:
        assert m.tooltip.startswith(f"{m.region_name}: ") and m.tooltip.endswith(" km/h")
        assert m.color in ("#ff3333", "#ff9933", "#33cc33")
