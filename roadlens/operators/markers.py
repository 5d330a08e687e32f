"""Positioned, styled map markers for the newest report rows, for any map client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens import config
from roadlens.functions import markers as M

MARKER_COLUMNS = [
    "measured_time", "station_id", "latitude", "longitude", "region_name", "avg_speed_kmh",
    "total_volume_cars", "traffic_status", "probable_cause", "road_condition", "temperature",
    "color", "radius", "tooltip", "popup",
]


def marker_table(report: DataFrame, n: int = config.MARKER_LIMIT) -> DataFrame:
    """The newest ``n`` mappable report rows with colour, radius, tooltip and popup.

    Order: measured_time descending (NULL last), then station_id. The limit is the feature (a
    map shows a bounded number of markers); Spark plans it as a distributed top-n, each task
    keeping only its best ``n`` rows.
    """
    mappable = report.filter(F.col("latitude").isNotNull()).select(*MARKER_COLUMNS[:11])
    newest = mappable.orderBy(F.col("measured_time").desc_nulls_last(), F.col("station_id").asc()).limit(n)
    return newest.select(
        *MARKER_COLUMNS[:11],
        M.marker_color("traffic_status").alias("color"),
        M.marker_radius("total_volume_cars").alias("radius"),
        M.marker_tooltip("region_name", "avg_speed_kmh").alias("tooltip"),
        M.marker_popup(
            "region_name", "traffic_status", "avg_speed_kmh", "total_volume_cars",
            "road_condition", "temperature", "probable_cause",
        ).alias("popup"),
    )
