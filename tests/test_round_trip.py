"""Round trips: flat rows packed into feed payloads by Spark and parsed back give the same rows."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from oracle import normalized
from roadlens.operators.parse import parse_stations, parse_traffic, parse_weather

ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def test_traffic_payloads_round_trip(spark, data_dir):
    readings = spark.read.parquet(os.path.join(data_dir, "sf0.001", "sensor_readings.parquet")).filter(
        ~F.isnan("sensor_value") | F.col("sensor_value").isNull()
    )
    sensor = F.struct(
        F.col("sensor_name").alias("name"),
        F.col("unit").alias("shortName"),
        F.col("sensor_value").alias("value"),
        F.date_format("measured_time", ISO).alias("measuredTime"),
    )
    stations = readings.groupBy("ingest_timestamp", "station_id").agg(F.collect_list(sensor).alias("sensorValues"))
    payloads = stations.groupBy("ingest_timestamp").agg(
        F.to_json(F.struct(F.collect_list(F.struct(F.col("station_id").alias("id"), "sensorValues")).alias("stations"))).alias("raw_payload")
    )
    landed = payloads.select(F.lit("id").alias("ingest_id"), F.lit("t").alias("source_system"), "raw_payload", "ingest_timestamp")
    cols = ["ingest_timestamp", "station_id", "sensor_name", "sensor_value", "unit", "measured_time"]
    got = normalized([r.asDict() for r in parse_traffic(landed).collect()], cols)
    want = normalized([r.asDict() for r in readings.select(*cols).collect()], cols)
    assert got == want


def test_weather_payloads_round_trip(spark):
    # Locations and weather values are made up for the test.
    rows = [
        ("2025-11-01 10:00:00", "Kivela", "2025-11-01T12:15", -2.5, 11.0, 0.4, 0.0, 71),
        ("2025-11-01 10:00:00", "Ostra", None, None, None, None, None, None),
        ("2025-11-01 11:00:00", "Kivela", "2025-11-01T13:15", 0.0, 15.0, 0.0, 1.2, 61),
    ]
    flat = spark.createDataFrame(rows, "ts string, city_name string, time string, t double, w double, s double, r double, c bigint")
    payload = F.to_json(F.struct(F.struct(
        F.col("time").alias("time"), F.col("t").alias("temperature_2m"), F.col("w").alias("wind_speed_10m"),
        F.col("s").alias("snowfall"), F.col("r").alias("rain"), F.col("c").alias("weather_code"),
    ).alias("current")))
    landed = flat.select(F.lit("i").alias("ingest_id"), "city_name", payload.alias("raw_payload"),
                         F.to_timestamp("ts").alias("ingest_timestamp"))
    got = sorted((r.city_name, r.forecast_time, r.temperature_c, r.wind_speed_kmh, r.snowfall_cm, r.rain_mm, r.weather_code)
                 for r in parse_weather(landed).collect())
    want = sorted((city, None if tm is None else datetime.fromisoformat(tm), t, w, s, r, c)
                  for _, city, tm, t, w, s, r, c in rows)
    assert got == want


def test_station_payloads_round_trip(spark):
    points = [(i, 19.0 + (i % 140) / 10.0, 59.0 + (i % 130) / 10.0) for i in range(300)]
    flat = spark.createDataFrame(points, "station_id bigint, longitude double, latitude double")
    feature = F.struct(
        F.lit("Feature").alias("type"), F.col("station_id").alias("id"),
        F.struct(F.lit("Point").alias("type"), F.array("longitude", "latitude", F.lit(0.0)).alias("coordinates")).alias("geometry"),
    )
    payloads = flat.groupBy((F.col("station_id") % 7).alias("page")).agg(
        F.to_json(F.struct(F.lit("FeatureCollection").alias("type"), F.collect_list(feature).alias("features"))).alias("raw_payload")
    )
    landed = payloads.select(F.lit("i").alias("ingest_id"), F.lit("s").alias("source_system"), "raw_payload",
                             F.current_timestamp().alias("ingest_timestamp"))
    got = sorted(tuple(r) for r in parse_stations(landed).collect())
    assert got == sorted(points)


def test_spreading_a_whole_feed_payload_keeps_every_reading(spark, data_dir):
    fetches = spark.read.parquet(os.path.join(data_dir, "sf0.001", "traffic_fetches.parquet"))
    cols = ["ingest_timestamp", "station_id", "sensor_name", "sensor_value", "unit", "measured_time"]
    plain = normalized([r.asDict() for r in parse_traffic(fetches).collect()], cols)
    spread = normalized([r.asDict() for r in parse_traffic(fetches, spread_partitions=5).collect()], cols)
    assert plain == spread
