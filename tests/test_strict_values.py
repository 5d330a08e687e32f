"""Odd values in payloads are read strictly. All payloads here are made up for the test."""

from __future__ import annotations

import json

import pytest

from roadlens.operators.parse import parse_stations, parse_traffic
from roadlens.plans import bronze

RAW = "ingest_id string, source_system string, raw_payload string, ingest_timestamp timestamp"


def raw(spark, payload: str):
    rows = spark.createDataFrame([("a", "t", payload, None)], RAW.replace("ingest_timestamp timestamp", "at string"))
    return rows.selectExpr("ingest_id", "source_system", "raw_payload", "timestamp'2025-11-02 00:00:00' AS ingest_timestamp")


def traffic(value, time: str) -> str:
    sensor = {"name": "KESKINOPEUS_60MIN", "shortName": "km/h", "value": value, "measuredTime": time}
    return json.dumps({"stations": [{"id": 1, "sensorValues": [sensor]}]})


@pytest.mark.parametrize("value", ["NaN", "Infinity", "n/a"])
def test_words_are_not_numbers(spark, value):
    assert parse_traffic(raw(spark, traffic(value, "2025-11-01T10:00:00Z"))).first().sensor_value is None


@pytest.mark.parametrize("time", ["12:30", "2025", "2025-11-01"])
def test_times_need_a_date_and_a_time(spark, time):
    assert parse_traffic(raw(spark, traffic(50.0, time))).first().measured_time is None


def test_text_after_a_payload_makes_it_unreadable(spark):
    payload = traffic(50.0, "2025-11-01T10:00:00Z")
    assert parse_traffic(raw(spark, payload)).count() == 1
    assert parse_traffic(raw(spark, payload + " <html>")).count() == 0


@pytest.mark.parametrize(("longitude", "kept"), [(25.0, 1), ("25.0", 1), ("25.0d", 0), ("NaN", 0)])
def test_coordinates_are_plain_numbers(spark, longitude, kept):
    feature = {"id": 7, "geometry": {"coordinates": [longitude, 61.0, 0]}}
    assert parse_stations(raw(spark, json.dumps({"features": [feature]}))).count() == kept


def test_appending_keeps_the_rows_of_earlier_landings(spark, data_dir, database):
    root = f"{data_dir}/sf0.001"
    once = bronze.land_traffic_feed_job(spark, root, mode="append", database=database).count()
    assert bronze.land_traffic_feed_job(spark, root, mode="append", database=database).count() == 2 * once > 0
