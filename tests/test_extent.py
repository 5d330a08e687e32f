"""The greatest distance in a group against comparing all pairs."""

import math
import random

import pytest

from roadlens.operators.extent import greatest_distance


@pytest.mark.parametrize("part_points", [100_000, 40])
def test_greatest_distance_matches_comparing_all_pairs(spark, part_points):
    rng = random.Random(2)
    groups = {
        1: [(60.0, 25.0)] * 3,
        2: [(60.0, 25.0), (60.5, 25.5)],
        3: [(float(i), 2.0 * i) for i in range(9)],
        4: [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)],
        5: [(math.cos(i), math.sin(i)) for i in range(150)],
        6: [(5.0, float(i)) for i in range(60)],
    }
    groups |= {k: [(rng.gauss(60, 3), rng.gauss(25, 1)) for _ in range(rng.randint(3, 200))] for k in range(7, 30)}
    groups |= {k: [(rng.randint(0, 4) / 10, rng.randint(0, 4) / 10) for _ in range(12)] for k in range(30, 60)}
    rows = [(k, *p) for k, points in groups.items() for p in points] + [(1, None, 3.0), (2, 90.0, None)]
    df = spark.createDataFrame(rows, "station long, lat double, lon double")
    found = dict(greatest_distance(df, "station", "lat", "lon", part_points).collect())
    assert found == pytest.approx({k: max(math.dist(p, q) for p in points for q in points) for k, points in groups.items()})


def test_no_points_give_no_rows(spark):
    assert greatest_distance(spark.createDataFrame([], "id long, x double, y double"), "id", "x", "y").count() == 0
