"""Enrichment and reporting jobs over the landed tables under one root folder.

Each job takes a session and the folder holding the landed tables and returns the result as a
lazy DataFrame; the caller decides where to write it (see ``roadlens.plans.rebuild`` for the
job that writes every layer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import enrich, report
from roadlens.operators.dimensions import current_stations, location_dimension
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.markers import marker_table
from roadlens.operators.nearest import all_location_distances, nearest_locations
from roadlens.operators.traffic import select_sensors, station_metrics
from roadlens.operators.weather import latest_weather_per_city, latest_weather_snapshot
from roadlens.plans.publish import GOLD_ENRICHED, GOLD_REPORT, LOCATIONS, publish
from roadlens.plans.shared import stations_and_locations
from roadlens.sources.inputs import Inputs


def load_location_dimension_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """The weather-location dimension built from the hand-typed location list.

    With a database, the stored dimension table is replaced by the result.
    """
    return publish(location_dimension(Inputs(spark, root).weather_points), database, LOCATIONS)


def current_stations_job(spark: SparkSession, root: str) -> DataFrame:
    """One deterministic position per station from the landed station feed."""
    return current_stations(Inputs(spark, root).station_fetches)


def select_sensors_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings of the 60-minute mean-speed and vehicle-pass sensors."""
    return select_sensors(Inputs(spark, root).sensor_readings)


def station_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Wide speed and volume per station and exact measurement time."""
    return station_metrics(Inputs(spark, root).sensor_readings)


def nearest_location_job(spark: SparkSession, root: str) -> DataFrame:
    """Each station's nearest weather location by planar degree distance."""
    stations, locations, n = stations_and_locations(spark, root)
    return nearest_locations(stations, locations, k=1, location_rows=n)


def nearest_locations_top3_job(spark: SparkSession, root: str) -> DataFrame:
    """The three nearest weather locations per station, ranked."""
    stations, locations, n = stations_and_locations(spark, root)
    return nearest_locations(stations, locations, k=3, location_rows=n)


def nearest_location_haversine_job(spark: SparkSession, root: str) -> DataFrame:
    """Each station's nearest weather location by great-circle distance in km."""
    stations, locations, n = stations_and_locations(spark, root)
    return nearest_locations(
        stations, locations, k=1, metric="haversine", dist_col="dist_km", location_rows=n
    )


def station_city_distances_job(spark: SparkSession, root: str) -> DataFrame:
    """Every station scored against every weather location (the full product, by definition)."""
    stations, locations, n = stations_and_locations(spark, root)
    return all_location_distances(stations, locations, location_rows=n)


def latest_weather_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather of the single newest batch, one row per location present in it."""
    return latest_weather_snapshot(Inputs(spark, root).weather_fetches)


def latest_weather_per_city_job(spark: SparkSession, root: str) -> DataFrame:
    """The newest usable weather of each location, whatever batch it came in."""
    return latest_weather_per_city(Inputs(spark, root).weather_fetches)


def traffic_enriched_job(
    spark: SparkSession, root: str, database: str | None = None, deduplicate: bool = False
) -> DataFrame:
    """Station metrics with region and the newest weather of the nearest location.

    With a database, the enriched gold table is replaced (rows and schema) by the result; with
    ``deduplicate``, re-landed readings count once.
    """
    src = Inputs(spark, root)
    enriched = enrich.traffic_enriched(
        src.sensor_readings, src.station_fetches, src.weather_points, src.weather_fetches, deduplicate
    )
    return publish(enriched, database, GOLD_ENRICHED)


def traffic_enriched_asof_job(spark: SparkSession, root: str) -> DataFrame:
    """Station metrics with the weather current at each measurement time."""
    src = Inputs(spark, root)
    return enrich.traffic_enriched_asof(
        src.sensor_readings, src.station_fetches, src.weather_points, src.weather_fetches
    )


def congestion_report_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Plausible enriched rows labelled with status, road condition, wind warning and cause.

    With a database, the analytics-ready gold table is replaced (rows and schema) by the result.
    """
    return publish(report.congestion_report(traffic_enriched_job(spark, root)), database, GOLD_REPORT)


def implausible_speed_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows the report drops as implausible, with the reason."""
    return report.implausible_speed_rows(traffic_enriched_job(spark, root))


def marker_table_job(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Styled map markers for the newest report rows."""
    return marker_table(congestion_report_job(spark, root), n)


def region_temperature_check_job(
    spark: SparkSession, root: str, names: list[str] | None = None
) -> DataFrame:
    """Distinct (region, temperature) pairs of the enriched rows for chosen regions.

    By default every location name is chosen; each region should show one snapshot temperature.
    """
    enriched = traffic_enriched_job(spark, root)
    pairs = enriched.select("region_name", "temperature")
    if names is not None:
        pairs = pairs.filter(F.col("region_name").isin(list(names)))
    else:
        locations = location_dimension(Inputs(spark, root).weather_points)
        pairs = pairs.join(
            broadcast_if_small(locations.select(F.col("city_name").alias("region_name"))),
            "region_name",
            "left_semi",
        )
    return pairs.distinct()
