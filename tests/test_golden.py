"""A hand-worked scenario: four locations, seven stations, one reading hour.

All payloads, names and values here are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from roadlens.operators.enrich import traffic_enriched
from roadlens.operators.markers import marker_table
from roadlens.operators.report import congestion_report

UTC = timezone.utc
T = datetime(2024, 1, 15, 12, 1, tzinfo=UTC)

LOCATIONS = [("Helsinki", 60.17, 24.94), ("Vantaa", 60.29, 25.04), ("Oulu", 65.01, 25.47), ("Rovaniemi", 66.50, 25.73)]

# city, batch time, temperature, snow, wind, code
WEATHER = [
    ("Helsinki", datetime(2024, 1, 15, 12, 5, tzinfo=UTC), -3.0, 0.4, 20.0, 71),
    ("Vantaa", datetime(2024, 1, 15, 12, 5, tzinfo=UTC), 0.0, 0.0, 5.0, 1),
    ("Oulu", datetime(2024, 1, 15, 12, 5, tzinfo=UTC), -10.0, 0.0, 15.0, 3),
    ("Rovaniemi", datetime(2024, 1, 15, 11, 5, tzinfo=UTC), -20.0, 1.0, 30.0, 73),
]

STATIONS = {1: (60.28, 24.90), 2: (65.00, 25.50), 3: (66.50, 25.70), 4: (60.30, 25.05), 5: (60.29, 25.10), 6: (60.00, 10.00), 7: (60.17, 24.94)}

READINGS = [
    (1, "KESKINOPEUS_60MIN_A", 50.0), (1, "KESKINOPEUS_60MIN_B", 55.0), (1, "OHITUKSET_60MIN_A", 500.0),
    (1, "OHITUKSET_60MIN_B", 400.0), (1, "KESKINOPEUS_5MIN_A", 120.0),
    (2, "KESKINOPEUS_60MIN_A", 40.0), (2, "OHITUKSET_60MIN_A", 801.9),
    (3, "KESKINOPEUS_60MIN_A", 85.0),
    (4, "KESKINOPEUS_60MIN_A", 100.0), (4, "OHITUKSET_60MIN_A", 3000.0),
    (5, "KESKINOPEUS_60MIN_A", 30.0), (5, "OHITUKSET_60MIN_A", 800.0),
    (6, "KESKINOPEUS_60MIN_A", 90.0), (6, "OHITUKSET_60MIN_A", 100.0),
    (7, "KESKINOPEUS_60MIN_A", 150.0), (7, "OHITUKSET_60MIN_A", 100.0),
]

EXPECTED = {
    1: ("Helsinki", 52.5, 900, "CONGESTED", "SNOWY", "HIGH_WIND", "WEATHER_IMPACT", 6.5),
    2: ("Oulu", 40.0, 801, "CONGESTED", "ICY_COLD", "NORMAL_WIND", "HIGH_VOLUME", 6.005),
    3: ("Rovaniemi", 85.0, None, "SLOW", "UNKNOWN", "NORMAL_WIND", "NORMAL", None),
    4: ("Vantaa", 100.0, 3000, "FREE_FLOW", "DRY_NORMAL", "NORMAL_WIND", "NORMAL", 15.0),
    5: ("Vantaa", 30.0, 800, "CONGESTED", "DRY_NORMAL", "NORMAL_WIND", "UNKNOWN_CONGESTION", 6.0),
}


@pytest.fixture(scope="module")
def scenario(spark):
    points = spark.createDataFrame(LOCATIONS, "city_name string, w_lat double, w_lon double")
    weather_rows = []
    for i, (city, ts, temp, snow, wind, code) in enumerate(WEATHER):
        payload = json.dumps({"current": {"time": "2024-01-15T14:00", "temperature_2m": temp, "wind_speed_10m": wind,
                                          "snowfall": snow, "rain": 0.0, "weather_code": code}})
        weather_rows.append((f"w{i}", city, payload, ts))
    weather = spark.createDataFrame(weather_rows, "ingest_id string, city_name string, raw_payload string, ingest_timestamp timestamp")
    features = [{"type": "Feature", "id": sid, "geometry": {"type": "Point", "coordinates": [lon, lat, 0.0]}}
                for sid, (lat, lon) in STATIONS.items()]
    station_payload = json.dumps({"type": "FeatureCollection", "features": features})
    stations = spark.createDataFrame(
        [("s1", "stations", station_payload, datetime(2024, 1, 15, 6, tzinfo=UTC))],
        "ingest_id string, source_system string, raw_payload string, ingest_timestamp timestamp",
    )
    readings = spark.createDataFrame(
        [(datetime(2024, 1, 15, 12, 5, tzinfo=UTC), sid, 10, name, value, "u", T) for sid, name, value in READINGS],
        "ingest_timestamp timestamp, station_id bigint, sensor_id bigint, sensor_name string, sensor_value double, "
        "unit string, measured_time timestamp",
    )
    enriched = traffic_enriched(readings, stations, points, weather)
    return enriched, congestion_report(enriched)


def test_enriched_keeps_stations_in_box_with_known_position(scenario):
    enriched, _ = scenario
    assert sorted(r.station_id for r in enriched.collect()) == [1, 2, 3, 4, 5, 7]


def test_report_rows_and_labels(scenario):
    _, report = scenario
    rows = {r.station_id: r for r in report.collect()}
    assert set(rows) == set(EXPECTED)
    for sid, (region, speed, volume, status, road, wind, cause, _) in EXPECTED.items():
        r = rows[sid]
        assert (r.region_name, float(r.avg_speed_kmh), r.total_volume_cars) == (region, speed, volume)
        assert (r.traffic_status, r.road_condition, r.wind_warning, r.probable_cause) == (status, road, wind, cause)
        assert r.match_hour == datetime(2024, 1, 15, 12, 0)


def test_marker_radius_and_text(scenario):
    _, report = scenario
    markers = {r.station_id: r for r in marker_table(report).collect()}
    for sid, expected in EXPECTED.items():
        radius = markers[sid].radius
        if expected[-1] is None:
            assert radius is None
        else:
            assert radius == pytest.approx(expected[-1])
    assert markers[1].tooltip == "Helsinki: 52.5 km/h"
    assert markers[3].color == "#ff9933" and markers[1].color == "#ff3333" and markers[4].color == "#33cc33"
    assert "n/a" in markers[3].popup


def test_deduplicated_enrichment_counts_a_relanded_reading_once(spark):
    readings = spark.createDataFrame(
        [(datetime(2024, 1, 15, 12, 5, tzinfo=UTC), 4, 10, "OHITUKSET_60MIN_A", 3000.0, "u", T),
         (datetime(2024, 1, 15, 15, 5, tzinfo=UTC), 4, 10, "OHITUKSET_60MIN_A", 3000.0, "u", T)],
        "ingest_timestamp timestamp, station_id bigint, sensor_id bigint, sensor_name string, sensor_value double, "
        "unit string, measured_time timestamp",
    )
    points = spark.createDataFrame(LOCATIONS, "city_name string, w_lat double, w_lon double")
    features = [{"id": 4, "geometry": {"coordinates": [25.05, 60.30, 0.0]}}]
    stations = spark.createDataFrame(
        [("s", "st", json.dumps({"features": features}), datetime(2024, 1, 15, 6, tzinfo=UTC))],
        "ingest_id string, source_system string, raw_payload string, ingest_timestamp timestamp",
    )
    weather = spark.createDataFrame([], "ingest_id string, city_name string, raw_payload string, ingest_timestamp timestamp")
    doubled = traffic_enriched(readings, stations, points, weather).first().total_volume_cars
    once = traffic_enriched(readings, stations, points, weather, deduplicate=True).first().total_volume_cars
    assert (doubled, once) == (6000, 3000)
