"""Traffic jams followed through space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.clusters import CELL, grid_cell, spot_links, with_component
from roadlens.operators.materialize import materialize


def jam_members(report: DataFrame, distance: float) -> DataFrame:
    """Congested stations per hour, each with the spot it belongs to.

    A spot is a grid cell through hours that follow each other, known by ``spot``. Cells are so small
    that all members of one are within ``distance`` of each other, so they are one jam without looking
    at pairs, for as long as the cell has members in every hour.
    """
    congested = report.filter((F.col("traffic_status") == "CONGESTED") & F.col("match_hour").isNotNull())
    members = congested.select("station_id", "match_hour", "region_name", "latitude", "longitude").distinct()
    members = materialize(members.withColumns(grid_cell(distance)))
    nth_hour = F.row_number().over(Window.partitionBy("row", "column").orderBy("hour"))
    cells = members.select(*CELL).distinct().withColumn("spot", F.xxhash64("row", "column", F.col("hour") - nth_hour))
    return materialize(members.join(cells, CELL))


def jam_histories(report: DataFrame, distance: float = 0.1) -> DataFrame:
    """One row per jam: where and when it began, how long it lasted, and when it was largest.

    Congested stations belong to one jam when they are at most ``distance`` degrees apart in the
    same hour or in two hours that follow each other, directly or through others.
    """
    members = jam_members(report, distance)
    jams = with_component(members, spot_links(members, distance, hours_apart=(0, 1)))
    first_station = F.min(F.struct("station_id", "region_name")).alias("first")
    hours = jams.groupBy("label", "match_hour").agg(F.count(F.lit(1)).alias("members"), first_station)
    largest = F.max(F.struct("members", (-F.unix_seconds("match_hour")).alias("earliest")))
    histories = hours.groupBy("label").agg(
        F.min(F.struct("match_hour", "first")).alias("began"),
        F.max("match_hour").alias("last_hour"),
        F.sum("members").alias("station_hours"),
        largest.alias("peak"),
    )
    stations = jams.groupBy("label").agg(F.countDistinct("station_id").alias("stations"))
    return histories.join(stations, "label").select(
        F.col("began.match_hour").alias("first_hour"),
        F.col("began.first.station_id").alias("origin_station"),
        "last_hour",
        F.col("began.first.region_name").alias("region_name"),
        "stations",
        "station_hours",
        F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_hour"),
        F.col("peak.members").alias("peak_stations"),
    )
