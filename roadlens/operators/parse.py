"""Flatten landed JSON payloads into typed rows (raw to cleaned layer).

Each landed row is parsed independently inside its own task, so parsing scales with the number
of landed payloads; nothing is shuffled. Parsing is permissive: bad text gives NULL fields or no
rows, never a failed job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import FINLAND_BOX, BoundingBox
from roadlens.functions import payloads
from roadlens.functions.geo import in_box
from roadlens.functions.times import parse_instant, parse_wall_time_as_utc

TRAFFIC_COLUMNS = [
    "ingest_timestamp", "station_id", "sensor_name", "sensor_value", "unit", "measured_time",
]

WEATHER_COLUMNS = [
    "ingest_timestamp", "city_name", "forecast_time", "temperature_c", "wind_speed_kmh",
    "snowfall_cm", "rain_mm", "weather_code",
]

WEATHER_VALUE_COLUMNS = ["temperature_c", "wind_speed_kmh", "snowfall_cm", "rain_mm", "weather_code"]


def traffic_sensor_values(
    fetches: DataFrame, *keep: str, spread_partitions: int | None = None
) -> DataFrame:
    """One row per sensor value of every station of every landed traffic payload.

    Returns the columns in ``keep`` (from the landed row) plus ``station_id`` and a struct
    ``sensor`` with the raw typed fields. Payloads that are not JSON, or have NULL or empty
    arrays, give no rows. When a whole feed lands as one row, one task parses it;
    ``spread_partitions`` then spreads its stations over that many partitions before their
    sensors are flattened.
    """
    parsed = fetches.select(
        *keep, payloads.parse_json("raw_payload", payloads.TRAFFIC_PAYLOAD).alias("_p")
    )
    stations = parsed.select(*keep, F.explode("_p.stations").alias("_s"))
    if spread_partitions:
        stations = stations.repartition(spread_partitions)
    return stations.select(
        *keep, F.col("_s.id").alias("station_id"), F.explode("_s.sensorValues").alias("sensor")
    )


def parse_traffic(fetches: DataFrame, spread_partitions: int | None = None) -> DataFrame:
    """Raw traffic payloads to one typed row per sensor reading, keeping the landing batch time.

    ``name`` becomes ``sensor_name``, ``value`` ``sensor_value`` (NULL when not a JSON number),
    ``shortName`` ``unit`` and ``measuredTime`` ``measured_time`` (NULL when unparseable).
    Nothing is filtered or deduplicated. ``spread_partitions`` is for feeds landed as a few
    very large payloads (see ``traffic_sensor_values``).
    """
    values = traffic_sensor_values(fetches, "ingest_timestamp", spread_partitions=spread_partitions)
    return values.select(
        "ingest_timestamp",
        "station_id",
        F.col("sensor.name").alias("sensor_name"),
        F.col("sensor.value").alias("sensor_value"),
        F.col("sensor.shortName").alias("unit"),
        parse_instant(F.col("sensor.measuredTime")).alias("measured_time"),
    )


def parse_weather(fetches: DataFrame, *extra: str) -> DataFrame:
    """One typed row per landed weather response; unparsed fields are NULL.

    ``current.time`` is local wall time without a zone and is read as UTC wall time.
    ``extra`` names further landed columns to carry along (for example ``ingest_id``).
    """
    cur = payloads.parse_json("raw_payload", payloads.WEATHER_PAYLOAD)["current"]
    return fetches.select(
        "ingest_timestamp",
        "city_name",
        parse_wall_time_as_utc(cur["time"]).alias("forecast_time"),
        cur["temperature_2m"].alias("temperature_c"),
        cur["wind_speed_10m"].alias("wind_speed_kmh"),
        cur["snowfall"].alias("snowfall_cm"),
        cur["rain"].alias("rain_mm"),
        cur["weather_code"].alias("weather_code"),
        *extra,
    )


def station_features(fetches: DataFrame, *keep: str) -> DataFrame:
    """Every feature of every landed station collection, read field by field.

    Columns: ``keep`` from the landed row, then ``station_id`` (the feature's id as a whole
    number), ``longitude`` = coordinates[0] and ``latitude`` = coordinates[1] as numbers (a
    numeric string counts), NULL when missing or not numeric.
    """
    features = payloads.parse_json("raw_payload", payloads.STATION_PAYLOAD)["features"]
    exploded = fetches.select(*keep, F.explode(features).alias("_f"))
    return exploded.select(
        *keep,
        payloads.json_integer("_f", "$.id").alias("station_id"),
        payloads.json_number("_f", "$.geometry.coordinates[0]").alias("longitude"),
        payloads.json_number("_f", "$.geometry.coordinates[1]").alias("latitude"),
    )


def parse_stations(
    fetches: DataFrame, box: BoundingBox = FINLAND_BOX, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Station id and point of every feature inside the box (edges kept), no deduplication.

    NULL coordinates drop, so NULL geometry, short arrays and swapped order drop; station_id may
    be NULL. The landing batch time is not kept unless named in ``keep``.
    """
    feats = station_features(fetches, *keep)
    kept = feats.filter(in_box("latitude", "longitude", box))
    return kept.select("station_id", "longitude", "latitude", *keep)


def first_records(traffic: DataFrame, stations: DataFrame) -> DataFrame:
    """The first station (traffic) or feature (stations) of every landed payload as JSON text.

    One row per landed row of both tables; NULL when the payload is not valid JSON or the array
    is missing, not an array, or empty. A read-only inspection that never fails.
    """
    t = traffic.select(
        F.lit("traffic").alias("feed"),
        "ingest_id",
        "ingest_timestamp",
        payloads.first_array_element("raw_payload", "stations").alias("first_record"),
    )
    s = stations.select(
        F.lit("stations").alias("feed"),
        "ingest_id",
        "ingest_timestamp",
        payloads.first_array_element("raw_payload", "features").alias("first_record"),
    )
    return t.unionByName(s)
