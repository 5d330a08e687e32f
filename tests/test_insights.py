"""Causes, jams, sensors and forecasts on small cases worked out by hand. All rows are made up."""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from roadlens.operators.causes import ReportRules, rule_change_impact, time_lost_by_cause
from roadlens.operators.forecast import next_hour_speed_forecast
from roadlens.operators.jams import jam_histories, jam_members
from roadlens.operators.patterns import frozen_sensors, lasting_speed_changes
from roadlens.operators.quality import traffic_parse_failures, traffic_payload_profile

START = datetime(2025, 11, 3)


def hour(n: float) -> datetime:
    return START + timedelta(hours=n)


def test_a_jam_is_followed_along_the_road_and_through_the_hours(spark):
    # Stations 1, 2, 3 stand 0.08 degrees apart in a row; 9 is far away.
    places = {1: 25.0, 2: 25.08, 3: 25.16, 9: 27.0}
    congested = [(1, 7), (2, 8), (3, 9), (2, 9), (1, 11), (9, 8), (3, 20), (1, 20)]
    rows = [(s, hour(h), f"r{s}", 61.0, places[s], "CONGESTED") for s, h in congested]
    rows += [(2, hour(20), "r2", 61.0, places[2], "SLOW"), (1, None, "r1", 61.0, 25.0, "CONGESTED")]
    schema = "station_id long, match_hour timestamp, region_name string, latitude double, longitude double, traffic_status string"
    found = jam_histories(spark.createDataFrame([*rows, rows[0]], schema)).collect()
    assert sorted(tuple(r) for r in found) == [
        (hour(7), 1, hour(9), "r1", 3, 4, hour(9), 2),
        (hour(8), 9, hour(8), "r9", 1, 1, hour(8), 1),
        (hour(11), 1, hour(11), "r1", 1, 1, hour(11), 1),
        (hour(20), 1, hour(20), "r1", 1, 1, hour(20), 1),
        (hour(20), 3, hour(20), "r3", 1, 1, hour(20), 1),
    ]


def test_a_place_congested_without_a_break_is_one_spot(spark):
    rows = [(s, hour(h), "r", 61.0, 25.0, "CONGESTED") for s, h in [(1, 3), (2, 4), (1, 5), (2, 5), (1, 6), (1, 8), (2, 9)]]
    schema = "station_id long, match_hour timestamp, region_name string, latitude double, longitude double, traffic_status string"
    members = jam_members(spark.createDataFrame(rows, schema), 0.1)
    spots = members.groupBy("spot").agg(F.min("match_hour"), F.max("match_hour"), F.count("*")).collect()
    assert sorted(tuple(r)[1:] for r in spots) == [(hour(3), hour(6), 5), (hour(8), hour(9), 2)]


ENRICHED = (
    "station_id long, measured_time timestamp, region_name string, avg_speed_kmh decimal(10,1), total_volume_cars long, "
    "temperature double, snowfall double, wind_speed double"
)


def test_changed_rules_move_rows_between_labels(spark):
    rows = [(50, 900, -3.0, 0.0), (50, 100, -3.0, 0.0), (50, 100, 3.0, 0.0), (160, 0, 3.0, 0.0), (200, 0, 3.0, 0.0)]
    df = spark.createDataFrame([(1, None, "r", Decimal(speed), volume, t, s, 0.0) for speed, volume, t, s in rows], ENRICHED)

    def impact(rules: ReportRules, label: str) -> dict:
        return {(r.old_value, r.new_value): r.rows for r in rule_change_impact(df, rules).collect() if r.label == label}

    assert impact(ReportRules(), "probable_cause") == {("HIGH_VOLUME", "HIGH_VOLUME"): 1, ("UNKNOWN_CONGESTION", "UNKNOWN_CONGESTION"): 2}
    assert impact(ReportRules(icy_roads=True), "probable_cause") == {
        ("HIGH_VOLUME", "WEATHER_IMPACT"): 1, ("UNKNOWN_CONGESTION", "WEATHER_IMPACT"): 1, ("UNKNOWN_CONGESTION", "UNKNOWN_CONGESTION"): 1,
    }
    wider = ReportRules(speed_min=55, speed_max=180, congested_below=40)
    assert impact(wider, "traffic_status") == {("CONGESTED", None): 3, (None, "FREE_FLOW"): 1}


def test_time_lost_is_measured_against_the_free_speed(spark):
    speeds = [100.0] * 17 + [110.0, 50.0, 2.0]
    rows = [(1, hour(i), "r", speed, 1000, 1.0, 0.0, 0.0) for i, speed in enumerate(speeds)]
    df = spark.createDataFrame(rows, ENRICHED.replace("decimal(10,1)", "double"))
    found = {r.probable_cause: r for r in time_lost_by_cause(df).collect()}
    assert found["NORMAL"].station_hours == 18 and found["NORMAL"].hours_lost_per_km == 0
    lost = 1000 * (1 / 50 - 1 / 100) + 1000 * (1 / 5 - 1 / 100)
    assert found["HIGH_VOLUME"].hours_lost_per_km == pytest.approx(lost)


def test_frozen_values_are_joined_across_days(spark):
    values = [5, 5, 7, 7] + [3] * 30 + [5, 3, 3] + [8] * 30
    rows = [(START, 1, 9, "A", float(v), "u", hour(2 * i)) for i, v in enumerate(values)]
    rows += [(hour(99), *row[1:]) for row in rows[:40]]  # landed again
    rows += [(START, 1, 9, "a", 1.0, "u", hour(1)), (START, 1, 9, "a", None, "u", hour(2)), (START, None, 9, "A", 3.0, "u", hour(3))]
    schema = "ingest_timestamp timestamp, station_id long, sensor_id long, sensor_name string, sensor_value double, unit string, measured_time timestamp"
    found = sorted(tuple(r) for r in frozen_sensors(spark.createDataFrame(rows, schema)).collect())
    assert found == [(1, "A", 67, 30, 3.0, hour(8), hour(66)), (1, "a", 1, 1, 1.0, hour(1), hour(1))]


def test_a_lasting_change_is_dated(spark):
    rows = [
        (station, hour(24 * day + h), "r", 100.0 - 20 * (h == 8) - (12 * (day >= 9) if station == 1 else 0), "SLOW")
        for station, days in ((1, 20), (2, 14), (3, 13)) for day in range(days) for h in (6, 8, 12) if (day + h) % 5
    ]
    schema = "station_id long, match_hour timestamp, region_name string, avg_speed_kmh double, traffic_status string"
    found = {r.station_id: r for r in lasting_speed_changes(spark.createDataFrame(rows, schema)).collect()}
    assert set(found) == {1, 2}
    assert (found[1].days, found[1].changed_on) == (20, hour(24 * 9).date())
    assert found[1].change_kmh == pytest.approx(-12, abs=0.5) and found[1].explained > 0.95
    assert (found[2].changed_on, found[2].explained) == (hour(24 * 7).date(), None)


def test_forecasts_beat_the_mean_and_ignore_what_comes_later(spark):
    def speed(station: int, n: int) -> float:
        rush = 35 * (n % 24 in (6, 7, 8, 15, 16))
        return 90 + 3 * station - rush + 8 * math.sin(n / 30 + station) + (n * 7919 * (station + 1)) % 11 - 5

    rows = [(s, hour(n), speed(s, n), 0.0) for s in range(6) for n in range(24 * 28) if (n + s) % 7]
    rows += [(99, hour(n), 60.0, 0.0) for n in range(24 * 26, 24 * 28)]  # first seen in the test week
    schema = "station_id long, match_hour timestamp, speed double, snowfall double"

    def forecast(hours: list[tuple]) -> dict:
        found = next_hour_speed_forecast(spark.createDataFrame(hours, schema)).collect()
        return {(r.station_id, r.match_hour): (r.actual_speed, r.predicted_speed) for r in found}

    found, turn = forecast(rows), hour(24 * 24)
    assert set(found) == {(s, at) for s, at, *_ in rows if at > rows[-1][1] - timedelta(hours=168)}
    assert all(0 <= predicted <= 150 for _, predicted in found.values())
    known = [r for r in rows if r[1] <= rows[-1][1] - timedelta(hours=168)]
    means = {s: [r[2] for r in known if r[0] == s] or [r[2] for r in known] for s in (*range(6), 99)}
    by_mean = sum(abs(a - sum(means[s]) / len(means[s])) for (s, _), (a, _) in found.items())
    assert sum(abs(a - p) for a, p in found.values()) <= 0.5 * by_mean
    changed = forecast([(s, at, 149 - v if at >= turn else v, snow) for s, at, v, snow in rows])
    assert all(changed[k][1] == pytest.approx(p) for k, (_, p) in found.items() if k[1] <= turn)
    assert forecast([]) == {} and len(forecast(rows[:5])) == 5


def test_incomplete_times_count_as_bad(spark):
    times = ["12:30", "2025", "2025-11-03T10:20:00Z", None]
    values = ",".join(f'{{"name":"x","value":1,"measuredTime":{f"{chr(34)}{t}{chr(34)}" if t else "null"}}}' for t in times)
    rows = [("a", START, f'{{"stations":[{{"id":1,"sensorValues":[{values}]}}]}}')]
    df = spark.createDataFrame(rows, "ingest_id string, ingest_timestamp timestamp, raw_payload string")
    assert traffic_parse_failures(df).first().bad_times == 3
    assert traffic_payload_profile(df).first().distinct_hours == 1
