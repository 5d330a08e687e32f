"""Jobs that write their tables: landing per run, layer tables, and an idempotent rebuild.

Response bodies are made up for the test.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from oracle import normalized, rows_match
from roadlens.operators.ingest import land_run
from roadlens.plans import bronze, gold, rebuild
from roadlens.plans.publish import BRONZE_TRAFFIC, BRONZE_WEATHER, GOLD_REPORT
from roadlens.sources.store import TableStore

UTC = timezone.utc
RESP = ("response_id string, run_id string, feed string, city_name string, request_url string, status_code int, "
        "body string, run_started_at timestamp, received_at timestamp")


def _run(spark, rows):
    return spark.createDataFrame(rows, RESP)


def test_land_run_overwrite_append_and_failed_runs(spark, database):
    store = TableStore(spark, database)
    t1, t2 = datetime(2025, 11, 1, 1, tzinfo=UTC), datetime(2025, 11, 1, 2, tzinfo=UTC)
    assert land_run(_run(spark, [("a", "r1", "traffic", None, "u", 200, "one", t1, t1)]), store, "traffic", BRONZE_TRAFFIC)
    assert not land_run(_run(spark, [("b", "r2", "traffic", None, "u", 500, "x", t2, t2)]), store, "traffic", BRONZE_TRAFFIC)
    assert [r.raw_payload for r in store.read(BRONZE_TRAFFIC).collect()] == ["one"]
    land_run(_run(spark, [("c", "r3", "traffic", None, "u", 204, "", t2, t2)]), store, "traffic", BRONZE_TRAFFIC, "append")
    assert sorted(r.raw_payload for r in store.read(BRONZE_TRAFFIC).collect()) == ["", "one"]
    # A weather run where every request failed keeps the previous table.
    land_run(_run(spark, [("w", "w1", "weather", "A", "u", 200, "a", t1, t1)]), store, "weather", BRONZE_WEATHER)
    land_run(_run(spark, [("v", "w2", "weather", "A", "u", 503, "x", t2, t2)]), store, "weather", BRONZE_WEATHER)
    assert [r.raw_payload for r in store.read(BRONZE_WEATHER).collect()] == ["a"]


def test_layer_jobs_write_their_tables(spark, data_dir, database):
    root = os.path.join(data_dir, "sf0.001")
    report = gold.congestion_report_job(spark, root, database=database)
    assert TableStore(spark, database).read(GOLD_REPORT).count() == report.count() > 0
    landed = bronze.land_traffic_feed_job(spark, root, database=database)
    assert TableStore(spark, database).read(BRONZE_TRAFFIC).count() == landed.count()


def test_rebuild_twice_equals_once(spark, data_dir, database):
    root = os.path.join(data_dir, "sf0.001")
    first = rebuild.rebuild_from_raw_job(spark, root, database)
    cols = first.columns
    once = normalized([r.asDict() for r in first.collect()], cols)
    second = rebuild.rebuild_from_raw_job(spark, root, database)
    assert rows_match(normalized([r.asDict() for r in second.collect()], cols), once)
    store = TableStore(spark, database)
    for table in ["silver_traffic", "silver_weather", "silver_stations", "dim_weather_locations",
                  "gold_traffic_enriched", "gold_analytics_ready"]:
        assert store.exists(table), table


def test_captured_feeds_reach_the_report_through_stored_tables(spark, data_dir, database):
    root = os.path.join(data_dir, "sf0.001")
    first = rebuild.captured_feeds_to_report_job(spark, root, database)
    once = normalized([r.asDict() for r in first.collect()], first.columns)
    again = rebuild.captured_feeds_to_report_job(spark, root, database)
    assert rows_match(normalized([r.asDict() for r in again.collect()], again.columns), once) and once
    responses = spark.read.parquet(f"{root}/api_responses.parquet")
    landed = spark.table(f"{database}.{BRONZE_TRAFFIC}")
    assert landed.count() == responses.filter("feed = 'traffic' AND status_code < 400").count()
    assert landed.join(responses, landed.ingest_id == responses.response_id, "left_anti").count() == 0
    names = {t.name for t in spark.catalog.listTables(database)}
    assert names == {"bronze_traffic_raw", "bronze_stations_raw", "bronze_weather_raw", "silver_traffic", "silver_weather",
                     "silver_stations", "dim_weather_locations", "gold_traffic_enriched", "gold_analytics_ready"}
