"""The greatest distance between any two points of a group, without comparing all pairs.

The farthest two points are corners of the group's convex hull, and the hull of several hulls is the
hull of all their points. Points are therefore first reduced to hulls in parts of bounded size, so
that no task holds all points of a large group, and the corners left are compared by turning
two parallel lines around the hull.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_POINTS = 100_000


def _turn(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> float:
    """Twice the area of a triangle; positive where a, b, c turn left."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def convex_hull(points: np.ndarray) -> np.ndarray:
    """Corners of the convex hull, counterclockwise; points on a line leave its two ends."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points
    sides = []
    for ordered in (points, points[::-1]):
        side: list[np.ndarray] = []
        for point in ordered:
            while len(side) > 1 and _turn(side[-2], side[-1], point) <= 0:
                side.pop()
            side.append(point)
        sides += side[:-1]
    return np.array(sides)


def diameter(hull: np.ndarray) -> float:
    """Greatest distance between two corners of a convex hull, going around it once."""
    count, far, best = len(hull), 1, 0.0
    for i in range(count):
        start, end = hull[i], hull[(i + 1) % count]
        while count > 2 and _turn(start, end, hull[(far + 1) % count]) > _turn(start, end, hull[far]):
            far = (far + 1) % count
        # The next corner may be equally far from this edge.
        for corner in (hull[far % count], hull[(far + 1) % count]):
            best = max(best, *(float(np.sqrt(((corner - of) ** 2).sum())) for of in (start, end)))
    return best


def greatest_distance(points: DataFrame, key: str, x: str, y: str, part_points: int = PART_POINTS) -> DataFrame:
    """``key`` and ``distance``, the greatest planar distance between two points of each key.

    A single point has distance 0; points with a NULL coordinate take no part. ``key`` must be a
    long without NULLs.
    """
    distinct = points.select(F.col(key).alias("key"), F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    distinct = distinct.filter("x IS NOT NULL AND y IS NOT NULL").distinct()
    largest = distinct.groupBy("key").count().agg(F.max("count")).first()[0] or 0

    def coordinates(table: pa.Table) -> np.ndarray:
        return np.column_stack([table.column("x").to_numpy(), table.column("y").to_numpy()])

    def corners(table: pa.Table) -> pa.Table:
        hull = convex_hull(coordinates(table))
        return pa.table({"key": pa.array([table.column("key")[0].as_py()] * len(hull), pa.int64()), "x": hull[:, 0], "y": hull[:, 1]})

    def widest(table: pa.Table) -> pa.Table:
        return pa.table({"key": table.column("key")[:1], "distance": [diameter(convex_hull(coordinates(table)))]})

    if largest > part_points:
        part = F.pmod(F.xxhash64("x", "y"), F.lit(-(-largest // part_points)))
        distinct = distinct.groupBy("key", part).applyInArrow(lambda table: corners(table), "key long, x double, y double")
    found = distinct.groupBy("key").applyInArrow(lambda table: widest(table), "key long, distance double")
    return found.select(F.col("key").alias(key), "distance")
