"""Connected components of nearby congested stations equal a union-find over all pairs."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from roadlens.operators.clusters import CELL, congestion_clusters, grid_cell, spot_links


def _union_find(points, distance):
    parent = {p[0]: p[0] for p in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (a, alat, alon) in enumerate(points):
        for b, blat, blon in points[i + 1:]:
            if ((alat - blat) ** 2 + (alon - blon) ** 2) ** 0.5 <= distance:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for p in parent:
        comps.setdefault(find(p), []).append(p)
    return {m: (min(ms), len(ms)) for ms in comps.values() for m in ms}


def test_clusters_match_union_find(spark):
    rng = random.Random(3)
    stations = [(i, 60 + rng.random() * 0.6, 24 + rng.random() * 0.6) for i in range(120)]
    # A chain of stations 0.09 degrees apart: one cluster through many hops.
    stations += [(500 + i, 62.0, 25.0 + 0.09 * i) for i in range(12)]
    hour = datetime(2025, 11, 1, 8)
    report = spark.createDataFrame([(hour, s[0], "CONGESTED") for s in stations], "match_hour timestamp, station_id bigint, traffic_status string")
    report = report.union(spark.createDataFrame([(hour, 9999, "SLOW")], report.schema))
    positions = spark.createDataFrame(stations + [(9999, 60.1, 24.1)], "station_id bigint, latitude double, longitude double")
    got = {r.station_id: (r.cluster_id, r.cluster_size) for r in congestion_clusters(report, positions, 0.1).collect()}
    assert got == _union_find(stations, 0.1)


def test_dense_area_and_several_hours(spark):
    rng = random.Random(9)
    dense = [(i, 61.0 + rng.random() * 0.04, 25.0 + rng.random() * 0.04) for i in range(200)]
    sparse = [(1000 + i, 60 + rng.random() * 2, 22 + rng.random() * 4) for i in range(150)]
    h1, h2 = datetime(2025, 11, 1, 8), datetime(2025, 11, 1, 9)
    rows = [(h1, s[0], "CONGESTED") for s in dense + sparse] + [(h2, s[0], "CONGESTED") for s in sparse[:80]]
    report = spark.createDataFrame(rows, "match_hour timestamp, station_id bigint, traffic_status string")
    positions = spark.createDataFrame(dense + sparse, "station_id bigint, latitude double, longitude double")
    got = {(r.match_hour, r.station_id): (r.cluster_id, r.cluster_size) for r in congestion_clusters(report, positions, 0.1).collect()}
    want = {(h1, k): v for k, v in _union_find(dense + sparse, 0.1).items()}
    want.update({(h2, k): v for k, v in _union_find(sparse[:80], 0.1).items()})
    assert got == want


def test_crowded_cells_are_linked_once(spark):
    hour = datetime(2025, 11, 1, 8)
    # Two crowds of 40 stations in cells side by side, made up for the test.
    crowds = [(i, hour, 61.01, 25.0 + 0.06 * (i % 2) + i / 1e5) for i in range(80)]
    members = spark.createDataFrame(crowds, "station_id bigint, match_hour timestamp, latitude double, longitude double")
    members = members.withColumns(grid_cell(0.1)).withColumn("spot", F.xxhash64(*CELL))
    assert members.select("spot").distinct().count() == 2
    assert spot_links(members, 0.1).count() == 1
