"""Table sinks, landing rules and the executor-side fetch with a fake transport.

Response bodies and URLs are made up for the test.
"""

from __future__ import annotations

import re
import zlib
from datetime import datetime, timezone

import pytest

from roadlens.operators import ingest
from roadlens.sources.store import SchemaMismatch, TableStore

UTC = timezone.utc
RESP = ("response_id string, run_id string, feed string, city_name string, request_url string, status_code int, "
        "body string, run_started_at timestamp, received_at timestamp")


def test_overwrite_enforces_schema_and_replace_does_not(spark, database):
    store = TableStore(spark, database)
    store.overwrite(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t")
    store.append(spark.createDataFrame([(2, "b")], "k bigint, v string"), "t")
    assert spark.table(f"{database}.t").count() == 2
    for write in (store.overwrite, store.append):
        with pytest.raises(SchemaMismatch):
            write(spark.createDataFrame([(1,)], "k bigint"), "t")
    store.replace(spark.createDataFrame([(1,)], "k bigint"), "t")
    assert store.read("t").columns == ["k"]


def test_readers_keep_the_rows_of_a_table_that_is_overwritten(spark, database):
    store = TableStore(spark, database)
    before = store.overwrite(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t")
    after = store.overwrite(before.selectExpr("k + 1 AS k", "v"), "t")
    assert [r.k for r in before.collect()] == [1]
    assert [r.k for r in after.collect()] == [r.k for r in store.read("t").collect()] == [2]


def test_managed_tables_are_not_replaced(spark, database):
    store = TableStore(spark, database)
    spark.range(3).write.saveAsTable(f"{database}.t")
    with pytest.raises(ValueError, match="managed"):
        store.replace(spark.range(1), "t")
    assert store.read("t").count() == 3


def test_overwrite_if_nonempty_keeps_the_old_table(spark, database):
    store = TableStore(spark, database)
    store.overwrite(spark.createDataFrame([(1, "a")], "k bigint, v string"), "t")
    wrote = store.overwrite_if_nonempty(spark.createDataFrame([], "k bigint, v string"), "t")
    assert not wrote and store.read("t").count() == 1


def _responses(spark):
    t1, t2, t3 = (datetime(2025, 11, 1, h, tzinfo=UTC) for h in (1, 2, 3))
    rows = [
        ("r1", "run1", "traffic", None, "u", 200, "{}", t1, t1),
        ("r2", "run2", "traffic", None, "u", 204, "", t2, t2),
        ("r3", "run3", "traffic", None, "u", 503, "down", t3, t3),
        ("w1", "wrun1", "weather", "A", "u", 200, "a1", t1, t1),
        ("w2", "wrun1", "weather", "B", "u", 200, "b1", t1, t1),
        ("w3", "wrun2", "weather", "A", "u", 200, "a2", t2, t2),
        ("w4", "wrun2", "weather", "B", "u", 301, "moved", t2, t2),
        ("w5", "wrun3", "weather", "A", "u", None, None, t3, None),
        ("s1", "srun1", "stations", None, "u", 200, "s", t1, t1),
        ("s2", "srun2", "stations", None, "u", 429, "slow", t2, t2),
    ]
    return spark.createDataFrame(rows, RESP)


def test_landing_rules(spark):
    responses = _responses(spark)
    over = ingest.landed_traffic(responses, "overwrite").collect()
    assert [(r.raw_payload, r.ingest_timestamp.hour) for r in over] == [("", 2)]
    app = ingest.landed_traffic(responses, "append").collect()
    assert sorted(r.raw_payload for r in app) == ["", "{}"]
    assert all(r.source_system == "digitraffic_tms_v1" for r in app)
    weather = ingest.landed_weather(responses).collect()
    assert [(r.city_name, r.raw_payload) for r in weather] == [("A", "a2")]
    stations = ingest.landed_stations(responses).collect()
    assert [r.raw_payload for r in stations] == ["s"]
    ids = [r.ingest_id for r in app]
    assert len(set(ids)) == len(ids)
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", i) for i in ids)


def test_fetch_returns_failures_as_rows(spark):
    answers = {"ok": (200, '{"current": {}}'), "busy": (429, "slow down"), "gone": (None, None)}

    def transport(url):
        return answers[url]

    requests = spark.createDataFrame(
        [(f"q{i}", "A", url, datetime(2025, 11, 1, tzinfo=UTC)) for i, url in enumerate(["ok", "busy", "gone"])],
        "request_id string, city_name string, request_url string, run_started_at timestamp",
    )
    got = {r.request_url: r for r in ingest.fetch(requests, transport, pause_s=0.0).collect()}
    assert got["ok"].status_code == 200 and got["ok"].body == '{"current": {}}' and got["ok"].received_at is not None
    assert got["busy"].status_code == 429
    assert got["gone"].status_code is None and got["gone"].received_at is None


def test_weather_fetch_run_lands_successes_and_keeps_table_on_total_failure(spark, data_dir, database):
    import os

    from roadlens.plans.bronze import fetch_feed_run, fetch_weather_run
    from roadlens.plans.publish import API_RESPONSES, BRONZE_TRAFFIC, BRONZE_WEATHER

    root = os.path.join(data_dir, "sf0.001")

    def half_fail(url):
        # Made-up answers: every other location is throttled.
        return (200, '{"current": {"temperature_2m": 1.0}}') if zlib.crc32(url.encode()) % 2 == 0 else (429, "slow down")

    def all_fail(url):
        return (None, None)

    t1, t2 = datetime(2025, 11, 1, 1, tzinfo=UTC), datetime(2025, 11, 1, 2, tzinfo=UTC)
    assert fetch_weather_run(spark, root, database, t1, half_fail, partitions=3)
    store = TableStore(spark, database)
    landed = store.read(BRONZE_WEATHER).count()
    answered = store.read(API_RESPONSES).filter("status_code = 200").count()
    assert landed == answered > 0
    assert not fetch_weather_run(spark, root, database, t2, all_fail, partitions=3)
    assert store.read(BRONZE_WEATHER).count() == landed
    assert store.read(API_RESPONSES).count() == 2 * store.read(API_RESPONSES).filter(f"run_started_at = '{t1.strftime('%Y-%m-%d %H:%M:%S')}'").count()
    assert fetch_feed_run(spark, database, "traffic", "u", t1, lambda url: (200, '{"stations": []}'))
    assert [r.raw_payload for r in store.read(BRONZE_TRAFFIC).collect()] == ['{"stations": []}']


def test_fetch_pauses_within_each_partition(spark):
    import time

    requests = spark.createDataFrame(
        [(f"q{i}", None, f"u{i}", datetime(2025, 11, 1, tzinfo=UTC)) for i in range(5)],
        "request_id string, city_name string, request_url string, run_started_at timestamp",
    ).coalesce(1)
    start = time.perf_counter()
    rows = ingest.fetch(requests, lambda url: (200, "ok"), per_partition_pause_every=2, pause_s=0.3).collect()
    assert len(rows) == 5 and time.perf_counter() - start >= 0.6


def test_ensure_namespace_creates_and_selects(spark):
    from roadlens.sources.store import ensure_namespace

    catalog, database = ensure_namespace(spark, "road_data")
    assert database == "road_data" and catalog
    assert ensure_namespace(spark, "road_data")[1] == "road_data"
    spark.catalog.setCurrentDatabase("default")


def test_fetched_feeds_reach_the_report_through_stored_tables(spark, data_dir, database):
    from roadlens.plans import bronze, gold, silver

    root = f"{data_dir}/sf0.001"
    answers = {}
    for feed in ("traffic", "station"):
        fetches = spark.read.parquet(f"{root}/{feed}_fetches.parquet").orderBy("ingest_timestamp")
        answers[feed] = next(r.raw_payload for r in fetches.collect() if len(r.raw_payload or "") > 1000)
    started = datetime(2025, 11, 1, 1, tzinfo=UTC)
    stored = f"catalog:{database}"
    gold.load_location_dimension_job(spark, root, database=database)
    assert bronze.fetch_feed_run(spark, database, "traffic", "u", started, lambda url: (200, answers["traffic"]))
    assert bronze.fetch_feed_run(spark, database, "stations", "u", started, lambda url: (200, answers["station"]))
    weather = '{"current": {"temperature_2m": -3.0, "snowfall": 0.5}}'
    assert bronze.fetch_weather_run(spark, stored, database, started, lambda url: (200, weather))
    silver.parse_traffic_job(spark, stored, database=database)
    report = gold.congestion_report_job(spark, stored, database=database)
    assert {r.road_condition for r in report.collect()} == {"SNOWY"}
    assert spark.table(f"{database}.gold_analytics_ready").count() == report.count() > 0
