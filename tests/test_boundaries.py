"""Edge cases of parsing, selection, thresholds and markers, on rows built here.

The payloads are made up for the test, including deliberately broken ones.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadlens.functions import labels, markers
from roadlens.operators.parse import parse_stations, parse_traffic, parse_weather
from roadlens.operators.report import congestion_report, implausible_speed_rows
from roadlens.operators.traffic import select_sensors, station_metrics

UTC = timezone.utc
RAW = "ingest_id string, source_system string, raw_payload string, ingest_timestamp timestamp"
WRAW = "ingest_id string, city_name string, raw_payload string, ingest_timestamp timestamp"
TS = datetime(2025, 11, 1, tzinfo=UTC)


def _traffic(spark, payloads):
    return spark.createDataFrame([(f"i{i}", "t", p, TS) for i, p in enumerate(payloads)], RAW)


def test_parse_traffic_bad_payloads_give_no_rows(spark):
    bad = ["not json", "{}", '{"stations": []}', '{"stations": [{"id": 1, "sensorValues": []}]}',
           '{"stations": [{"id": 1, "sensorValues": null}]}', '{"stations": [{"id": 1}', "<html>502</html>"]
    assert parse_traffic(_traffic(spark, bad)).count() == 0


def test_parse_traffic_bad_value_and_time_keep_the_reading(spark):
    payload = json.dumps({"stations": [{"id": 7, "sensorValues": [
        {"name": "KESKINOPEUS_60MIN_A", "shortName": "km/h", "value": "n/a", "measuredTime": "2025-11-01T10:00:00Z"},
        {"name": "OHITUKSET_60MIN_A", "shortName": "kpl/h", "value": 12.5, "measuredTime": "2025-13-45T99:00:00Z"},
    ]}]})
    rows = sorted(parse_traffic(_traffic(spark, [payload, payload])).collect(), key=lambda r: r.sensor_name)
    assert len(rows) == 4  # a repeated landed row repeats its readings
    speed, volume = rows[0], rows[2]
    assert speed.sensor_value is None and speed.measured_time == datetime(2025, 11, 1, 10)
    assert volume.sensor_value == 12.5 and volume.measured_time is None and volume.unit == "kpl/h"


def test_parse_weather_one_row_per_input(spark):
    good = json.dumps({"current": {"time": "2025-11-14T16:15", "temperature_2m": -1.5, "wind_speed_10m": 15,
                                   "snowfall": 0.2, "rain": 0, "weather_code": "71"}})
    df = spark.createDataFrame([("a", " Oulu", good, TS), ("b", "Oulu", "Internal Server Error", TS),
                                ("c", "Oulu", '{"error": true}', TS)], WRAW)
    rows = {r.city_name + str(i): r for i, r in enumerate(parse_weather(df).orderBy("forecast_time").collect())}
    assert len(rows) == 3
    parsed = [r for r in rows.values() if r.forecast_time is not None][0]
    assert parsed.city_name == " Oulu"
    assert parsed.forecast_time == datetime(2025, 11, 14, 16, 15)
    assert parsed.temperature_c == -1.5 and parsed.wind_speed_kmh == 15.0 and parsed.weather_code is None


def test_parse_stations_box_edges_and_odd_coordinates(spark):
    feats = [
        {"id": 1, "geometry": {"coordinates": [24.0, 59.0, 0]}},
        {"id": 2, "geometry": {"coordinates": [33.0, 72.0, 0]}},
        {"id": 3, "geometry": {"coordinates": [19.0, 60.0]}},
        {"id": 4, "geometry": {"coordinates": [24.0, 58.99, 0]}},
        {"id": 5, "geometry": {"coordinates": [60.0, 24.0, 0]}},
        {"id": 6, "geometry": None},
        {"id": 7, "geometry": {"coordinates": [24.0]}},
        {"id": "8", "geometry": {"coordinates": ["25.5", "61.5", 0]}},
        {"geometry": {"coordinates": [25.0, 61.0]}},
    ]
    df = spark.createDataFrame([("s", "st", json.dumps({"features": feats}), TS), ("e", "st", "<html/>", TS),
                                ("f", "st", '{"features": []}', TS)], RAW)
    got = sorted((r.station_id or -1, r.latitude, r.longitude) for r in parse_stations(df).collect())
    assert got == [(-1, 61.0, 25.0), (1, 59.0, 24.0), (2, 72.0, 33.0), (3, 60.0, 19.0), (8, 61.5, 25.5)]


def test_select_sensors_is_case_sensitive(spark):
    names = ["KESKINOPEUS_60MIN_A", "keskinopeus_60min_a", "VAPAA_OSUUS_60MIN", "OHITUKSET_5MIN", None, "OHITUKSET_60MIN_X"]
    df = spark.createDataFrame([(TS, 1, 1, n, 1.0, "u", TS) for n in names],
                               "ingest_timestamp timestamp, station_id bigint, sensor_id bigint, sensor_name string, "
                               "sensor_value double, unit string, measured_time timestamp")
    assert sorted(r.sensor_name for r in select_sensors(df).collect()) == ["KESKINOPEUS_60MIN_A", "OHITUKSET_60MIN_X"]


def _readings(spark, rows):
    return spark.createDataFrame(
        [(TS, sid, 1, name, value, "u", t) for sid, name, value, t in rows],
        "ingest_timestamp timestamp, station_id bigint, sensor_id bigint, sensor_name string, sensor_value double, "
        "unit string, measured_time timestamp",
    )


def test_metrics_split_times_and_repeats(spark):
    t0 = datetime(2025, 11, 1, 10, tzinfo=UTC)
    t1 = datetime(2025, 11, 1, 10, 0, 1, tzinfo=UTC)
    rows = [(1, "KESKINOPEUS_60MIN", 50.0, t0), (1, "OHITUKSET_60MIN", 400.9, t1), (1, "OHITUKSET_60MIN", 400.9, t1),
            (None, "OHITUKSET_60MIN", 3.0, None), (None, "OHITUKSET_60MIN", 4.0, None)]
    got = {(r.station_id, r.measured_time): r for r in station_metrics(_readings(spark, rows)).collect()}
    assert got[(1, datetime(2025, 11, 1, 10))].avg_speed_kmh == Decimal("50.0")
    assert got[(1, datetime(2025, 11, 1, 10))].total_volume_cars is None
    assert got[(1, datetime(2025, 11, 1, 10, 0, 1))].total_volume_cars == 801  # repeated reading counts twice
    assert got[(None, None)].total_volume_cars == 7


@pytest.mark.parametrize(
    "speed,status", [(59.94, "CONGESTED"), (59.95, "SLOW"), (85.04, "SLOW"), (85.05, "FREE_FLOW")]
)
def test_status_uses_the_rounded_speed(spark, speed, status):
    rows = [(1, "KESKINOPEUS_60MIN", speed, TS)]
    m = station_metrics(_readings(spark, rows)).select(labels.traffic_status("avg_speed_kmh").alias("s"))
    assert m.first().s == status


def test_plausibility_filter_and_quarantine_partition_the_rows(spark):
    speeds = [0.0, 0.04, 149.96, 150.0, 75.0, 0.05]
    rows = [(i, "KESKINOPEUS_60MIN", s, TS) for i, s in enumerate(speeds)] + [(9, "OHITUKSET_60MIN", 10.0, TS)]
    enriched = station_metrics(_readings(spark, rows)).select(
        "*", F.lit("R").alias("region_name"), F.lit(60.0).alias("latitude"), F.lit(25.0).alias("longitude"),
        F.lit(None).cast("double").alias("temperature"), F.lit(0.0).alias("snowfall"), F.lit(0.0).alias("wind_speed"),
    )
    kept = {r.station_id for r in congestion_report(enriched).collect()}
    dropped = {r.station_id: r.reason for r in implausible_speed_rows(enriched).collect()}
    assert kept == {4, 5}
    assert dropped == {0: "not_positive", 1: "not_positive", 2: "too_fast", 3: "too_fast", 9: "no_speed"}


def test_label_thresholds(spark):
    df = spark.createDataFrame(
        [(15.0, 0.1, None, 30.0, 900), (15.1, -1.0, 5.0, 70.0, 900), (None, 0.0, -0.5, 50.0, 800)],
        "wind double, snow double, temp double, speed double, vol bigint",
    )
    rows = df.select(
        labels.wind_warning("wind").alias("w"), labels.road_condition("snow", "temp").alias("r"),
        labels.probable_cause("speed", "snow", "vol").alias("c"),
    ).collect()
    assert [(r.w, r.r, r.c) for r in rows] == [
        ("NORMAL_WIND", "SNOWY", "WEATHER_IMPACT"),
        ("HIGH_WIND", "UNKNOWN", "NORMAL"),
        ("NORMAL_WIND", "ICY_COLD", "UNKNOWN_CONGESTION"),
    ]


def test_marker_radius_bounds_and_escaping(spark):
    df = spark.createDataFrame([(0, "a<b"), (2600, "x&y"), (2601, None), (None, "q")], "v bigint, region string")
    rows = df.select(markers.marker_radius("v").alias("r"), markers.marker_tooltip("region", F.lit(None)).alias("t")).collect()
    assert [r.r for r in rows] == [2.0, 15.0, 15.0, None]
    assert rows[0].t == "a<b: n/a km/h" and rows[2].t == "n/a: n/a km/h"
    popup = df.select(markers.marker_popup("region", F.lit(None), F.lit(None), "v", F.lit(None), F.lit(None), F.lit(None)).alias("p")).first().p
    assert "a&lt;b" in popup and "<b>Status:</b> n/a" in popup


def test_coordinates_in_urls_are_plain_shortest_decimals(spark):
    from roadlens.functions.urls import coordinate_text

    values = [60.17, 25.0, 0.0001, -33.8688, 151.2093, 69.9, 120.00001, 0.5, -0.0005]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(coordinate_text("v").alias("t")).collect()]
    assert got == ["60.17", "25.0", "0.0001", "-33.8688", "151.2093", "69.9", "120.00001", "0.5", "-0.0005"]
