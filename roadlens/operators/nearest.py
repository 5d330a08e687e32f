"""Exact k-nearest weather locations per station, without pairing every station with every location.

Locations are bucketed into square grid cells of side ``g`` degrees. Each station looks only at
the locations in its own cell and the eight around it (an equi-join on cell keys against the
small location dimension). Every location outside that 3 x 3 block is at least ``g`` away in
latitude or longitude, so when the k-th best candidate is closer than that bound the answer is
exact, ties included. Stations that are not yet resolved move to a coarser grid (4x per level).
The last level's cells are at least twice the largest coordinate in use, so every location lies
in every station's block there and the answer is exact without a bound check; only stations far
from all locations ever reach it. The work per station is bounded by the local location
density instead of the size of the location table, and every level is a hash join on cell keys.

For great-circle distance, cells are latitude bands (all longitudes), which keeps the bound
valid across the antimeridian: a location two bands away is at least ``R * g`` (radians) away.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import EARTH_RADIUS_KM
from roadlens.functions.geo import haversine_km, planar_distance
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize

DEFAULT_CELLS = (1.0, 4.0, 16.0)


def _distance(metric: str) -> Column:
    if metric == "planar":
        return planar_distance("latitude", "longitude", "w_lat", "w_lon")
    if metric == "haversine":
        return haversine_km("latitude", "longitude", "w_lat", "w_lon")
    raise ValueError(f"unknown metric {metric!r}")


def _bound(metric: str, cell: float) -> float:
    """Smallest possible distance to a location outside the searched block."""
    if metric == "planar":
        return cell
    return EARTH_RADIUS_KM * math.radians(cell)


def _order_key(metric: str, dist: Column) -> Column:
    # Great-circle distances within 1e-9 km count as equal, so the name decides.
    return F.round(dist, 9) if metric == "haversine" else dist


def _cells(cell: float, metric: str, lat: str, lon: str) -> tuple[Column, Column]:
    ci = F.floor(F.col(lat) / cell)
    cj = F.lit(0).cast("bigint") if metric == "haversine" else F.floor(F.col(lon) / cell)
    return ci, cj


def _neighbour_cells(cell: float, metric: str) -> Column:
    ci, cj = _cells(cell, metric, "latitude", "longitude")
    if metric == "haversine":
        offsets = [(d, 0) for d in (-1, 0, 1)]
    else:
        offsets = [(di, dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)]
    return F.explode(
        F.array(*[F.struct((ci + di).alias("ci"), (cj + dj).alias("cj")) for di, dj in offsets])
    )


def _extent(df: DataFrame, lat: str, lon: str) -> float:
    """Largest absolute finite coordinate of a table (0 when there is none)."""
    big = F.greatest(F.abs(F.col(lat)), F.abs(F.col(lon)))
    finite = ~(F.isnan(F.col(lat)) | F.isnan(F.col(lon)))
    value = df.filter(finite).agg(F.max(big).alias("m")).first()["m"]
    return 0.0 if value is None or math.isinf(value) else float(value)


def grid_levels(cells: tuple[float, ...], extent: float, growth: float = 4.0) -> list[float]:
    """Cell sizes to try, ending with one at least twice the coordinate extent."""
    levels = list(cells)
    while levels[-1] < 2.0 * extent:
        levels.append(levels[-1] * growth)
    return levels


def nearest_locations(
    points: DataFrame,
    locations: DataFrame,
    k: int = 1,
    metric: str = "planar",
    key: str = "station_id",
    cells: tuple[float, ...] = DEFAULT_CELLS,
    dist_col: str = "dist_score",
    location_rows: int | None = None,
    direct_pairs: int = 1_000_000,
) -> DataFrame:
    """The ``k`` closest locations per point, ranked by distance then ``city_name``.

    ``points`` has ``key``, ``latitude``, ``longitude`` (one row per key, coordinates not NULL),
    best materialized by the caller since every grid level reads it;
    ``locations`` has ``city_name``, ``w_lat``, ``w_lon`` (coordinates not NULL). Output:
    ``key``, ``rank`` (1..k, no gaps; only when k > 1), ``city_name`` and ``dist_col``. Every
    point gets min(k, number of locations) rows, however far away it is. Once the unsettled
    points times the locations is at most ``direct_pairs``, they go straight to the level whose
    cells cover everything, which settles them in one step.
    """
    loc = locations.select("city_name", "w_lat", "w_lon")
    n_loc = location_rows if location_rows is not None else loc.count()
    pending = points.select(key, "latitude", "longitude")
    remaining = pending.count()
    out_cols = [key, "rank", "city_name", dist_col] if k > 1 else [key, "city_name", dist_col]
    pieces = []
    levels = list(cells)
    level = 0
    while remaining > 0 and n_loc > 0:
        jump = 0 < level < len(cells) and remaining * n_loc <= direct_pairs
        if jump or level == len(levels):
            # Few points left, or the fine grids are used up: add coarser levels up to one whose
            # cells cover every coordinate in use, where the answer needs no bound check.
            extent = max(_extent(pending, "latitude", "longitude"), _extent(loc, "w_lat", "w_lon"))
            levels = grid_levels(tuple(cells), extent)
            if len(levels) == len(cells):
                levels.append(levels[-1] * 4.0)
            if jump:
                level = len(levels) - 1
        cell = levels[level]
        last = level == len(levels) - 1 and level >= len(cells)
        top = _top_candidates(pending, loc, n_loc, cell, k, metric, key, dist_col)
        if last:
            pieces.append(top.select(*out_cols))
            break
        bound = _bound(metric, cell)
        resolved = materialize(
            top.filter(F.col("_all") | ((F.col("_m") == F.lit(k)) & (F.col("_kth") < bound))).select(*out_cols)
        )
        pieces.append(resolved)
        done = resolved.select(key).distinct() if k > 1 else resolved.select(key)
        settled = done.count()
        remaining -= settled
        if remaining > 0 and settled > 0:
            pending = materialize(pending.join(done, key, "left_anti"))
        level += 1
    if not pieces:
        schema = points.select(key).schema
        empty = points.sparkSession.createDataFrame([], schema)
        extra = (
            [F.lit(None).cast("int").alias("rank")] if k > 1 else []
        ) + [F.lit(None).cast("string").alias("city_name"), F.lit(None).cast("double").alias(dist_col)]
        return empty.select(key, *extra)
    result = pieces[0]
    for piece in pieces[1:]:
        result = result.unionByName(piece)
    if k > 1:
        result = result.withColumn("rank", F.col("rank").cast("int"))
    return result


def _top_candidates(
    pending: DataFrame, loc: DataFrame, n_loc: int, cell: float, k: int, metric: str, key: str, dist_col: str
) -> DataFrame:
    """Best ``k`` locations per point among the 3 x 3 block of cells, with resolution facts.

    ``_kth`` is the k-th best distance, ``_m`` the number of kept candidates and ``_all`` whether
    every location was a candidate.
    """
    ci, cj = _cells(cell, metric, "w_lat", "w_lon")
    loc_cells = broadcast_if_small(loc.select("*", ci.alias("ci"), cj.alias("cj")), known_rows=n_loc)
    probes = pending.select(key, "latitude", "longitude", _neighbour_cells(cell, metric).alias("_c"))
    probes = probes.select(key, "latitude", "longitude", "_c.ci", "_c.cj")
    cand = probes.join(loc_cells, ["ci", "cj"]).select(key, "city_name", _distance(metric).alias("_d"))
    cand = cand.withColumn("_o", _order_key(metric, F.col("_d")))
    if k == 1:
        best = cand.groupBy(key).agg(
            F.min(F.struct("_o", "city_name", "_d")).alias("_b"), F.count("*").alias("_n")
        )
        return best.select(
            key,
            F.col("_b.city_name").alias("city_name"),
            F.col("_b._d").alias(dist_col),
            F.col("_b._d").alias("_kth"),
            F.lit(1).alias("_m"),
            (F.col("_n") == F.lit(n_loc)).alias("_all"),
        )
    by_key = Window.partitionBy(key)
    ranked = cand.withColumn("rank", F.row_number().over(by_key.orderBy("_o", "city_name"))).filter(
        F.col("rank") <= k
    )
    return ranked.select(
        key,
        "rank",
        "city_name",
        F.col("_d").alias(dist_col),
        F.max("_d").over(by_key).alias("_kth"),
        F.count("*").over(by_key).alias("_m"),
    ).withColumn("_all", F.col("_m") == F.lit(n_loc))


def all_location_distances(
    points: DataFrame, locations: DataFrame, key: str = "station_id", location_rows: int | None = None
) -> DataFrame:
    """Every point scored against every location by planar degree distance.

    The output is by definition the full product (points x locations); the location side is a
    size-checked broadcast and the point side streams through it without a shuffle.
    """
    loc = broadcast_if_small(locations.select("city_name", "w_lat", "w_lon"), known_rows=location_rows)
    pairs = points.select(key, "latitude", "longitude").crossJoin(loc)
    return pairs.select(
        key, "city_name", planar_distance("latitude", "longitude", "w_lat", "w_lon").alias("dist_score")
    )
