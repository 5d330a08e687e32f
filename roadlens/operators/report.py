"""The labelled congestion report and its quarantine of implausible rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens import config
from roadlens.functions import labels
from roadlens.functions.times import hour_floor

REPORT_COLUMNS = [
    "measured_time", "match_hour", "station_id", "region_name", "latitude", "longitude",
    "avg_speed_kmh", "total_volume_cars", "temperature", "snowfall", "wind_speed",
    "traffic_status", "road_condition", "wind_warning", "probable_cause",
]


def plausible_speed(df: DataFrame, lo: float = config.SPEED_MIN, hi: float = config.SPEED_MAX) -> DataFrame:
    """Keep rows with lo < rounded mean speed < hi; NULL speed drops."""
    s = F.col("avg_speed_kmh")
    return df.filter((s > lo) & (s < hi))


def congestion_report(enriched: DataFrame) -> DataFrame:
    """Plausible enriched rows with an hour bucket and the four labels.

    Speed is rounded before it is filtered and labelled, so 59.95 becomes 60.0 and is SLOW.
    A pure projection over the enriched rows: no shuffle.
    """
    kept = plausible_speed(enriched)
    return kept.select(
        "measured_time",
        hour_floor("measured_time").alias("match_hour"),
        "station_id", "region_name", "latitude", "longitude", "avg_speed_kmh",
        "total_volume_cars", "temperature", "snowfall", "wind_speed",
        labels.traffic_status("avg_speed_kmh").alias("traffic_status"),
        labels.road_condition("snowfall", "temperature").alias("road_condition"),
        labels.wind_warning("wind_speed").alias("wind_warning"),
        labels.probable_cause("avg_speed_kmh", "snowfall", "total_volume_cars").alias("probable_cause"),
    )


def implausible_speed_rows(
    enriched: DataFrame, lo: float = config.SPEED_MIN, hi: float = config.SPEED_MAX
) -> DataFrame:
    """The enriched rows the report drops, with the reason; together they partition the input."""
    s = F.col("avg_speed_kmh")
    reason = (
        F.when(s.isNull(), "no_speed")
        .when(s <= lo, "not_positive")
        .when(s >= hi, "too_fast")
    )
    return enriched.select(
        "measured_time", "station_id", "region_name", "avg_speed_kmh", "total_volume_cars",
        reason.alias("reason"),
    ).filter(F.col("reason").isNotNull())
