"""Landed input tables: names, schemas and a reader that prunes columns at the scan.

The feed jobs land six tables under a common root: either a folder holding one Parquet file or
folder per table, or ``catalog:<database>`` for tables registered in the session catalog. In a
database the tables that the landing and cleaning jobs store are found under their own names too,
so each job can read what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_SCHEMAS = {
    "weather_points": "city_name string, w_lat double, w_lon double",
    "station_fetches": (
        "ingest_id string, source_system string, raw_payload string, ingest_timestamp timestamp"
    ),
    "traffic_fetches": (
        "ingest_id string, source_system string, raw_payload string, ingest_timestamp timestamp"
    ),
    "sensor_readings": (
        "ingest_timestamp timestamp, station_id bigint, sensor_id bigint, sensor_name string, "
        "sensor_value double, unit string, measured_time timestamp"
    ),
    "weather_fetches": (
        "ingest_id string, city_name string, raw_payload string, ingest_timestamp timestamp"
    ),
    "api_responses": (
        "response_id string, run_id string, feed string, city_name string, request_url string, "
        "status_code int, body string, run_started_at timestamp, received_at timestamp"
    ),
}


# The stored table that serves as an input where no table has the input's own name.
STORED_AS = {
    "weather_points": "dim_weather_locations",
    "station_fetches": "bronze_stations_raw",
    "traffic_fetches": "bronze_traffic_raw",
    "sensor_readings": "silver_traffic",
    "weather_fetches": "bronze_weather_raw",
}

CATALOG_PREFIX = "catalog:"


def catalog_table(spark: SparkSession, root: str, name: str) -> str | None:
    """The full table name when ``root`` names a catalog database, else None."""
    if not root.startswith(CATALOG_PREFIX):
        return None
    database = root[len(CATALOG_PREFIX):]
    named = f"`{database}`.`{name}`"
    if name in STORED_AS and not spark.catalog.tableExists(named):
        return f"`{database}`.`{STORED_AS[name]}`"
    return named


def table_path(root: str, name: str) -> str:
    """Location of an input table under a folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read one landed table; naming ``columns`` keeps the scan to those columns only."""
    registered = catalog_table(spark, root, name)
    df = spark.read.table(registered) if registered else spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Inputs:
    """The landed tables under one root, read lazily on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_input(self.spark, self.root, name, *columns)

    @property
    def weather_points(self) -> DataFrame:
        return self("weather_points")

    @property
    def station_fetches(self) -> DataFrame:
        return self("station_fetches")

    @property
    def traffic_fetches(self) -> DataFrame:
        return self("traffic_fetches")

    @property
    def sensor_readings(self) -> DataFrame:
        return self("sensor_readings")

    @property
    def weather_fetches(self) -> DataFrame:
        return self("weather_fetches")

    @property
    def api_responses(self) -> DataFrame:
        return self("api_responses")
