"""The grid nearest-location search equals a brute-force scan, ties and far points included."""

from __future__ import annotations

import random

import pytest

from roadlens.functions.geo import haversine_km_py
from roadlens.operators.nearest import nearest_locations


def _brute(points, locations, k, metric):
    out = {}
    for sid, lat, lon in points:
        scored = []
        for name, wlat, wlon in locations:
            if metric == "planar":
                d = ((lat - wlat) * (lat - wlat) + (lon - wlon) * (lon - wlon)) ** 0.5
                key = d
            else:
                d = haversine_km_py(lat, lon, wlat, wlon)
                key = round(d, 9)
            scored.append((key, name.encode("utf-8"), name, d))
        scored.sort()
        out[sid] = [(name, d) for _, _, name, d in scored[:k]]
    return out


def _data(seed):
    rng = random.Random(seed)
    locations = [(f"L{i:03d}", round(rng.uniform(59, 70), 2), round(rng.uniform(20, 32), 2)) for i in range(60)]
    # Two names at one point, and a point equidistant from two locations.
    locations += [("Twin-A", 62.0, 25.0), ("Twin-B", 62.0, 25.0), ("Edge-W", 65.0, 21.0), ("Edge-E", 65.0, 23.0)]
    points = [(i, round(rng.uniform(59, 72), 3), round(rng.uniform(19, 33), 3)) for i in range(300)]
    points += [(1000, 62.0, 25.0), (1001, 65.0, 22.0), (1002, -40.0, 170.0), (1003, 89.0, -179.0)]
    return points, locations


@pytest.mark.parametrize("direct_pairs", [0, 1_000_000])
@pytest.mark.parametrize("metric", ["planar", "haversine"])
@pytest.mark.parametrize("k", [1, 3])
def test_grid_search_equals_brute_force(spark, metric, k, direct_pairs):
    points, locations = _data(7)
    pdf = spark.createDataFrame(points, "station_id bigint, latitude double, longitude double")
    ldf = spark.createDataFrame(locations, "city_name string, w_lat double, w_lon double")
    got = nearest_locations(pdf, ldf, k=k, metric=metric, dist_col="d", direct_pairs=direct_pairs).collect()
    want = _brute(points, locations, k, metric)
    by_station: dict[int, list] = {}
    for r in got:
        by_station.setdefault(r.station_id, []).append(r)
    assert set(by_station) == set(want)
    for sid, rows in by_station.items():
        rows = sorted(rows, key=lambda r: r["rank"]) if k > 1 else rows
        assert [r.city_name for r in rows] == [name for name, _ in want[sid]], sid
        for r, (_, d) in zip(rows, want[sid]):
            assert r.d == pytest.approx(d, rel=1e-12, abs=1e-9)
        if k > 1:
            assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_fewer_locations_than_k(spark):
    pdf = spark.createDataFrame([(1, 60.0, 25.0)], "station_id bigint, latitude double, longitude double")
    ldf = spark.createDataFrame([("A", 61.0, 25.0), ("B", 10.0, 10.0)], "city_name string, w_lat double, w_lon double")
    got = sorted((r["rank"], r.city_name) for r in nearest_locations(pdf, ldf, k=3).collect())
    assert got == [(1, "A"), (2, "B")]


def test_plan_has_no_cartesian_product(spark):
    pdf = spark.createDataFrame([(1, 60.0, 25.0)], "station_id bigint, latitude double, longitude double")
    ldf = spark.createDataFrame([("A", 61.0, 25.0)], "city_name string, w_lat double, w_lon double")
    plan = nearest_locations(pdf, ldf)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
