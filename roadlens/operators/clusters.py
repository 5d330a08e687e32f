"""Spatial clusters of stations congested in the same hour (connected components).

Members closer than ``D`` degrees belong together. They stand in spots: grid cells so small that all
members of one are within ``D`` of each other. Only links between spots are looked for, so nothing
pairs every member of a crowded area with every other, and the components are found over spots.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.geo import planar_distance
from roadlens.operators.components import component_roots
from roadlens.operators.materialize import materialize

CELL = ["hour", "row", "column"]


def grid_cell(distance: float) -> dict[str, Column]:
    """The hour, row and column of a member's cell; members of one are within ``distance`` of each other."""
    side = distance / math.sqrt(2.0)
    return {
        "hour": F.floor(F.unix_seconds("match_hour") / 3600),
        "row": F.floor(F.col("latitude") / side),
        "column": F.floor(F.col("longitude") / side),
    }


def spot_links(members: DataFrame, distance: float, hours_apart: Iterable[int] = (0,)) -> DataFrame:
    """Pairs (``a``, ``b``) of spots with members in neighbouring cells within ``distance`` of each other.

    ``hours_apart`` says how many hours later the other spot may be.
    """
    steps = [(later, up, right) for later in hours_apart for up in range(-2, 3) for right in range(-2, 3)]
    # Of two spots in one hour, one looks at the other.
    steps = [step for step in steps if step > (0, 0, 0)]
    around = F.array(*[F.struct(*[F.lit(s).alias(n) for s, n in zip(step, ("later", "up", "right"))]) for step in steps])
    places = members.select("spot", "latitude", "longitude", *CELL).distinct()
    probes = places.select("*", F.explode(around).alias("to")).select(
        F.col("spot").alias("a"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
        (F.col("hour") + F.col("to.later")).alias("hour"),
        (F.col("row") + F.col("to.up")).alias("row"),
        (F.col("column") + F.col("to.right")).alias("column"),
    )
    near = planar_distance("lat", "lon", "latitude", "longitude") <= distance
    pairs = probes.join(places, CELL).filter(near & (F.col("a") != F.col("spot")))
    return pairs.select("a", F.col("spot").alias("b")).distinct()


def with_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the ``label`` that all spots linked directly or through others share."""
    roots = component_roots(links).select(F.col("node").alias("spot"), "root")
    return members.join(roots, "spot", "left").withColumn("label", F.coalesce("root", "spot")).drop("root")


def congestion_clusters(report: DataFrame, stations: DataFrame, distance: float = 0.1) -> DataFrame:
    """Per hour, clusters of congested stations lying within ``distance`` degrees of each other.

    Members are stations with a CONGESTED report row in the hour, at their current position.
    One row per (match_hour, station_id) with the cluster id (smallest member id) and size.
    """
    congested = (
        report.filter((F.col("traffic_status") == "CONGESTED") & F.col("match_hour").isNotNull())
        .select("match_hour", "station_id")
        .distinct()
    )
    members = congested.join(stations.select("station_id", "latitude", "longitude"), "station_id")
    members = members.withColumns(grid_cell(distance)).withColumn("spot", F.xxhash64(*CELL))
    members = materialize(members)
    labelled = with_component(members, spot_links(members, distance)).select("match_hour", "station_id", "label")
    clusters = labelled.groupBy("label").agg(
        F.min("station_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return labelled.join(clusters, "label").select("match_hour", "station_id", "cluster_id", "cluster_size")
