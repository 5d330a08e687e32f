"""Enrichment: station metrics joined with position, region (nearest location) and weather.

The readings are aggregated to one row per station and time *before* any join, which shrinks
the large side several-fold; the per-station context (position, region, weather) is one row
per station and is broadcast when its measured size allows, otherwise joined by a shuffle that
adaptive execution can split when one station is hot.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.dimensions import current_stations, location_dimension
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize
from roadlens.operators.nearest import nearest_locations
from roadlens.operators.parse import parse_weather
from roadlens.operators.quality import deduplicate_readings
from roadlens.operators.sequences import with_next_time
from roadlens.operators.traffic import station_metrics
from roadlens.operators.weather import latest_weather_snapshot

ENRICHED_COLUMNS = [
    "measured_time", "station_id", "region_name", "latitude", "longitude", "avg_speed_kmh",
    "total_volume_cars", "weather_source", "temperature", "snowfall", "wind_speed", "weather_code",
]

ASOF_COLUMNS = [
    "measured_time", "station_id", "region_name", "latitude", "longitude", "avg_speed_kmh",
    "total_volume_cars", "temperature", "snowfall", "wind_speed", "weather_code", "weather_time",
]


def weather_defaults(df: DataFrame) -> DataFrame:
    """Missing snow, wind and code become 0; temperature stays NULL (0 degrees would mislead)."""
    return df.select(
        *[c for c in df.columns if c not in ("temperature_c", "snowfall_cm", "wind_speed_kmh", "weather_code")],
        F.col("temperature_c").alias("temperature"),
        F.coalesce(F.col("snowfall_cm"), F.lit(0.0)).alias("snowfall"),
        F.coalesce(F.col("wind_speed_kmh"), F.lit(0.0)).alias("wind_speed"),
        F.coalesce(F.col("weather_code"), F.lit(0).cast("bigint")).alias("weather_code"),
    )


def station_regions(station_fetches: DataFrame, weather_points: DataFrame) -> DataFrame:
    """One row per usable station: position and region (its nearest weather location).

    The station and location dimensions are independent small jobs, so they run concurrently.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        stations_job = pool.submit(lambda: materialize(current_stations(station_fetches)))
        locations_job = pool.submit(lambda: materialize(location_dimension(weather_points)))
        stations, locations = stations_job.result(), locations_job.result()
    nearest = nearest_locations(stations, locations, k=1)
    return stations.join(nearest, "station_id").select(
        "station_id", "latitude", "longitude", F.col("city_name").alias("region_name")
    )


def station_context(
    station_fetches: DataFrame, weather_points: DataFrame, weather_fetches: DataFrame
) -> DataFrame:
    """Per station: position, region and the newest weather snapshot of that region (or defaults)."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        regions_job = pool.submit(station_regions, station_fetches, weather_points)
        snapshot_job = pool.submit(
            lambda: materialize(latest_weather_snapshot(weather_fetches).withColumnRenamed("city_name", "region_name"))
        )
        regions, snapshot = regions_job.result(), snapshot_job.result()
    joined = regions.join(broadcast_if_small(snapshot), "region_name", "left")
    context = weather_defaults(
        joined.select(
            "station_id", "region_name", "latitude", "longitude",
            "temperature_c", "snowfall_cm", "wind_speed_kmh", "weather_code",
        )
    )
    return materialize(context)


def enrich_metrics(metrics: DataFrame, context: DataFrame, how: str = "inner") -> DataFrame:
    """Join station metrics with the station context.

    Metrics of unknown stations drop, or keep a NULL region with a ``left`` join.
    """
    joined = metrics.join(broadcast_if_small(context), "station_id", how)
    return joined.select(
        "measured_time", "station_id", "region_name", "latitude", "longitude", "avg_speed_kmh",
        "total_volume_cars", F.col("region_name").alias("weather_source"), "temperature",
        "snowfall", "wind_speed", "weather_code",
    )


def traffic_enriched(
    readings: DataFrame,
    station_fetches: DataFrame,
    weather_points: DataFrame,
    weather_fetches: DataFrame,
    deduplicate: bool = False,
) -> DataFrame:
    """Mean speed and total volume per station and time, with region and the newest weather.

    Every landed reading counts, so a reading landed twice doubles its volume; with
    ``deduplicate`` each measurement counts once (the earliest landed copy).
    """
    if deduplicate:
        readings = deduplicate_readings(readings)
    metrics = station_metrics(readings)
    context = station_context(station_fetches, weather_points, weather_fetches)
    return enrich_metrics(metrics, context)


def _hour_index(ts):
    return F.floor(F.unix_seconds(ts) / 3600)


WEATHER_VALUES = ["temperature_c", "snowfall_cm", "wind_speed_kmh", "weather_code"]


def weather_validity(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validity intervals of parsed weather, as two small materialized lookup tables.

    ``weather`` is parsed weather with ``ingest_id``; among rows landed at the same time the
    smallest ``ingest_id`` wins. Each landed time is valid until the next one of the same
    location. Bounded intervals are cut into hour buckets (``_city``, ``_h``, ``_from``, ``_to``,
    ``_w``); the open last interval of each location is kept apart (``_tcity``, ``_tfrom``,
    ``_tw``). Both grow with locations x hours, not with the readings.
    """
    per_time = weather.groupBy(F.col("city_name").alias("_city"), F.col("ingest_timestamp").alias("_from")).agg(
        F.min(F.struct("ingest_id", *WEATHER_VALUES)).alias("_w")
    )
    spans = materialize(with_next_time(per_time, "_city", "_from", "_to"))
    bounded = spans.filter(F.col("_to").isNotNull()).select(
        "_city", "_from", "_to", "_w",
        F.explode(
            F.sequence(_hour_index(F.col("_from")), _hour_index(F.col("_to") - F.expr("INTERVAL 1 MICROSECOND")))
        ).alias("_h"),
    )
    tail = spans.filter(F.col("_to").isNull()).select(
        F.col("_city").alias("_tcity"), F.col("_from").alias("_tfrom"), F.col("_w").alias("_tw")
    )
    return materialize(bounded), tail


def attach_weather_asof(
    rows: DataFrame, validity: tuple[DataFrame, DataFrame], city: str, ts: str
) -> DataFrame:
    """Attach to each row the weather of ``city`` landed last at or before ``ts``.

    The lookup is an equi-join on (location, hour) plus a range test against the bucketed
    intervals, then a per-location lookup of the open last interval; both tables are broadcast
    when their measured size allows. Adds ``temperature_c``, ``snowfall_cm``, ``wind_speed_kmh``,
    ``weather_code`` and ``weather_time`` (NULL when none).
    """
    bounded, tail = validity
    keyed = rows.withColumn("_h", _hour_index(F.col(ts)))
    b = broadcast_if_small(bounded)
    hit = keyed.join(
        b,
        (keyed[city] == b["_city"]) & (keyed["_h"] == b["_h"]) & (b["_from"] <= keyed[ts]) & (keyed[ts] < b["_to"]),
        "left",
    ).drop(b["_h"]).drop("_city", "_to")
    t = broadcast_if_small(tail)
    both = hit.join(t, (hit[city] == t["_tcity"]) & (t["_tfrom"] <= hit[ts]), "left")
    w = F.coalesce(F.col("_w"), F.col("_tw"))
    when_ = F.coalesce(F.col("_from"), F.col("_tfrom"))
    return both.select(
        *rows.columns,
        *[w[c].alias(c) for c in WEATHER_VALUES],
        when_.alias("weather_time"),
    )


def traffic_enriched_asof(
    readings: DataFrame,
    station_fetches: DataFrame,
    weather_points: DataFrame,
    weather_fetches: DataFrame,
) -> DataFrame:
    """Station metrics with the weather that was current at each measurement time.

    An optional alternative to the newest-batch snapshot: the weather of the nearest location
    landed last at or before ``measured_time``. No such row, or a NULL time, gives no weather.
    """
    metrics = station_metrics(readings)
    weather = parse_weather(
        weather_fetches.select("ingest_id", "city_name", "raw_payload", "ingest_timestamp"), "ingest_id"
    )
    with ThreadPoolExecutor(max_workers=2) as pool:
        regions_job = pool.submit(lambda: materialize(station_regions(station_fetches, weather_points)))
        validity_job = pool.submit(weather_validity, weather)
        regions, validity = regions_job.result(), validity_job.result()
    joined = metrics.join(broadcast_if_small(regions), "station_id").select(
        "measured_time", "station_id", "region_name", "latitude", "longitude",
        "avg_speed_kmh", "total_volume_cars",
    )
    with_weather = attach_weather_asof(joined, validity, "region_name", "measured_time")
    return weather_defaults(with_weather).select(*ASOF_COLUMNS)
