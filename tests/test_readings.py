"""Repeated readings and map tiles: figures worked out by hand, and no more shuffling or memory than needed.

All rows are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

from roadlens.operators.quality import duplicate_readings, reading_quality_profile

T = [datetime(2025, 11, 3, h) for h in range(4)]
READINGS = (
    "ingest_timestamp timestamp, station_id long, sensor_id long, sensor_name string, sensor_value double, "
    "unit string, measured_time timestamp"
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeated_measurements_are_shuffled_once(spark):
    rows = [
        (T[1], 1, 1, "a", 5.0, "u", T[0]), (T[2], 1, 1, "a", None, "u", T[0]), (T[2], 1, 1, "a", 6.0, "u", T[0]),
        (T[3], 1, 1, "a", 5.0, "u", T[0]), (T[1], 2, 1, "a", None, "u", T[0]), (T[1], 2, 1, "a", None, "u", T[0]),
        (T[1], 2, 1, "A", 0.0, "u", T[0]), (T[1], 3, 1, "a", 0.0, "u", T[0]), (T[1], 3, 1, "a", -0.0, "u", T[0]),
        (T[1], None, 1, "a", 1.0, "u", T[0]), (T[1], None, 1, "a", 1.0, "u", T[0]),
    ]
    found = duplicate_readings(spark.createDataFrame(rows, READINGS))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "a", T[0], 4, 2, 3), (2, "a", T[0], 2, 0, 1), (3, "a", T[0], 2, 1, 1),
    ]
    plan = plan_of(duplicate_readings(spark.createDataFrame(rows, READINGS)))
    assert plan.count("Exchange") == 1 and "Expand" not in plan


def test_readings_are_grouped_after_the_shuffle(spark):
    rows = [(T[1], 1, 1, "a", 5.0, "u", T[0])] * 3 + [(T[1], 1, 1, None, None, "u", None)] * 2
    profile = reading_quality_profile(spark.createDataFrame(rows, READINGS))
    assert [tuple(r) for r in profile.collect()] == [(1, 5, 2, 2, 2, 3, T[0], T[0])]
    plan = plan_of(reading_quality_profile(spark.createDataFrame(rows, READINGS)))
    below = plan[plan.rindex("Exchange"):]
    assert "HashAggregate" not in below
