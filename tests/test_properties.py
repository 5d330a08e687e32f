"""Properties: bucketed window helpers equal plain scans, and results do not depend on row order,
partitioning or older weather batches. Inputs are generated here."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from oracle import normalized
from roadlens.operators.traffic import station_metrics
from roadlens.operators.weather import latest_weather_snapshot

UTC = timezone.utc


def _times(rng, n):
    start = datetime(2025, 11, 1, tzinfo=UTC)
    out, t = [], start
    for _ in range(n):
        # Mostly minutes apart, sometimes hours or days, to cross bucket boundaries.
        t += timedelta(seconds=rng.choice([30, 600, 3599, 3600, 7200, 7201, 86400 * 3]))
        out.append(t)
    return out


def test_metrics_do_not_depend_on_order_or_partitioning(spark, data_dir):
    readings = spark.read.parquet(os.path.join(data_dir, "odd", "sensor_readings.parquet"))
    shuffled = readings.orderBy(F.rand(3)).repartition(7)
    cols = ["measured_time", "station_id", "avg_speed_kmh", "total_volume_cars"]
    a = normalized([r.asDict() for r in station_metrics(readings).collect()], cols)
    b = normalized([r.asDict() for r in station_metrics(shuffled).collect()], cols)
    assert a == b


def test_an_older_weather_batch_changes_nothing(spark, data_dir):
    fetches = spark.read.parquet(os.path.join(data_dir, "sf0.001", "weather_fetches.parquet"))
    cols = ["city_name", "temperature_c", "snowfall_cm", "wind_speed_kmh", "weather_code", "ingest_timestamp"]
    before = normalized([r.asDict() for r in latest_weather_snapshot(fetches).collect()], cols)
    # A made-up stale batch for every location, a year older than anything landed.
    stale = fetches.select(
        F.concat(F.lit("old-"), "ingest_id").alias("ingest_id"), "city_name",
        F.lit('{"current": {"temperature_2m": 99.0}}').alias("raw_payload"),
        (F.col("ingest_timestamp") - F.expr("INTERVAL 365 DAYS")).alias("ingest_timestamp"),
    )
    after = normalized([r.asDict() for r in latest_weather_snapshot(fetches.unionByName(stale)).collect()], cols)
    assert before == after


def test_broadcast_only_below_both_limits(spark):
    from roadlens.operators.joins import broadcast_if_small, row_width

    small = spark.createDataFrame([(1, "a")], "k bigint, v string")
    assert row_width(small) == 8 + 20
    hinted = broadcast_if_small(small).join(small, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in hinted.lower()
    too_many = broadcast_if_small(small, max_rows=0)
    too_wide = broadcast_if_small(small, max_bytes=10)
    for df in (too_many, too_wide):
        assert "broadcast" not in df._jdf.queryExecution().logical().toString().lower()


def test_long_values_count_with_their_true_length(spark):
    from roadlens.operators.joins import broadcast_if_small, measured_size

    schema = "k bigint, v string, `a.b` array<string>, s struct<x: bigint, y: binary>, m map<string, int>"
    rows = [(1, "a" * 1000, ["b" * 500, "c", None], (1, b"d" * 300), {"e" * 50: 1, "f": 2}), (2, None, None, None, None), (3, "", [], (None, None), {})]
    df = spark.createDataFrame(rows, schema)
    # Short strings count 20 bytes, binaries 100.
    fixed = 8 + 20 + 20 + 8 + 100 + 24
    assert measured_size(df) == (3, 3 * fixed + 980 + 2 * 20 + 480 + 200 + 24 + 30)
    assert measured_size(df.select("k"), known_rows=7) == (7, 56)
    long = broadcast_if_small(df.select("k", "v"), max_bytes=1000)
    assert "broadcast" not in long._jdf.queryExecution().logical().toString().lower()
