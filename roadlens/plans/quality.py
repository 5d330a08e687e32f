"""Data-quality jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import quality as Q
from roadlens.operators.dimensions import current_stations, location_dimension, station_candidates
from roadlens.operators.materialize import materialize
from roadlens.operators.nearest import nearest_locations
from roadlens.operators.traffic import station_metrics
from roadlens.operators.weather import latest_weather_snapshot, newest_batch_time
from roadlens.plans.shared import stations_and_locations
from roadlens.sources.inputs import INPUT_SCHEMAS, Inputs


def duplicate_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Measurements that arrive more than once."""
    return Q.duplicate_readings(Inputs(spark, root).sensor_readings)


def deduplicate_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per measurement, so re-landed readings stop doubling volumes."""
    return Q.deduplicate_readings(Inputs(spark, root).sensor_readings)


def reading_quality_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Per station: missing values, missing times and repeated rows."""
    return Q.reading_quality_profile(Inputs(spark, root).sensor_readings)


def late_readings_job(spark: SparkSession, root: str, lag_hours: float = 2.0) -> DataFrame:
    """Readings landed more than ``lag_hours`` after measurement."""
    return Q.late_readings(Inputs(spark, root).sensor_readings, lag_hours)


def sensor_name_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """Sensor names and units with how the reporting jobs treat them."""
    return Q.sensor_name_catalog(Inputs(spark, root).sensor_readings)


def readings_without_station_job(spark: SparkSession, root: str) -> DataFrame:
    """Stations that send readings but have no usable position."""
    src = Inputs(spark, root)
    stations = materialize(current_stations(src.station_fetches))
    return Q.readings_without_station(src.sensor_readings, stations)


def split_time_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Station-time groups carrying only speed or only volume."""
    return Q.split_time_groups(station_metrics(Inputs(spark, root).sensor_readings))


def traffic_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed traffic payloads that yield no readings or unusable ones."""
    return Q.traffic_parse_failures(Inputs(spark, root).traffic_fetches)


def traffic_payload_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, stations, readings and distinct hours of every landed traffic payload."""
    return Q.traffic_payload_profile(Inputs(spark, root).traffic_fetches)


def weather_parse_failures_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed weather responses with no or incomplete current weather."""
    return Q.weather_parse_failures(Inputs(spark, root).weather_fetches)


def weather_batch_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    """Per weather batch: locations present, missing, unknown and repeated, and unparsed rows."""
    src = Inputs(spark, root)
    return Q.weather_batch_completeness(src.weather_fetches, location_dimension(src.weather_points))


def unmatched_weather_cities_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather names that match no location, and locations that never get weather."""
    src = Inputs(spark, root)
    return Q.unmatched_weather_cities(src.weather_fetches, location_dimension(src.weather_points))


def weather_dimension_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated names, shared points and missing coordinates in the location list."""
    return Q.weather_dimension_conflicts(Inputs(spark, root).weather_points)


def weather_history_by_city_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather history per location from all landed batches."""
    return Q.weather_history_by_city(Inputs(spark, root).weather_fetches)


def weather_staleness_job(spark: SparkSession, root: str) -> DataFrame:
    """Age of each location's newest usable weather relative to the newest batch."""
    src = Inputs(spark, root)
    newest = newest_batch_time(src("weather_fetches", "ingest_timestamp"))
    return Q.weather_staleness(src.weather_fetches, location_dimension(src.weather_points), newest)


def stations_without_weather_job(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose nearest location has no usable weather in the newest batch."""
    src = Inputs(spark, root)
    stations, locations, n = stations_and_locations(spark, root)
    nearest = nearest_locations(stations, locations, k=1, location_rows=n)
    return Q.stations_without_weather(nearest, latest_weather_snapshot(src.weather_fetches))


def rejected_stations_job(spark: SparkSession, root: str) -> DataFrame:
    """Station features the parse drops, with the reason."""
    return Q.rejected_stations(Inputs(spark, root).station_fetches)


def station_coordinate_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose position changes between fetches."""
    return Q.station_coordinate_changes(station_candidates(Inputs(spark, root).station_fetches))


def station_feed_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Stations added, removed or moved between consecutive station fetches."""
    src = Inputs(spark, root)
    positions = station_candidates(src.station_fetches)
    return Q.station_feed_diff(positions, src("station_fetches", "ingest_timestamp"))


def successful_responses_job(spark: SparkSession, root: str) -> DataFrame:
    """Captured responses the landing rules keep."""
    return Q.successful_responses(Inputs(spark, root).api_responses)


def feed_run_health_job(spark: SparkSession, root: str) -> DataFrame:
    """Per feed run: outcomes of the requests and the slowest answer."""
    return Q.feed_run_health(Inputs(spark, root).api_responses)


def table_row_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each landed table."""
    src = Inputs(spark, root)
    return Q.table_row_counts({name: src(name) for name in INPUT_SCHEMAS})



def station_data_availability_job(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: reporting hours and the share that carry both speed and volume."""
    return Q.station_data_availability(station_metrics(Inputs(spark, root).sensor_readings))


def location_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per weather location: how many stations it serves and how far the farthest one is."""
    stations, locations, n = stations_and_locations(spark, root)
    return Q.location_coverage(nearest_locations(stations, locations, k=1, location_rows=n), locations)
