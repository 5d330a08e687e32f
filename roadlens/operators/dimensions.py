"""Dimensions the enrichment joins against: weather locations and current station positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import FINLAND_BOX, BoundingBox
from roadlens.operators.parse import parse_stations


def location_dimension(points: DataFrame) -> DataFrame:
    """Typed weather-location dimension: one usable row per exact location name.

    Rows lacking a name or a coordinate are dropped. A repeated name keeps its smallest latitude,
    then smallest longitude; exact repeats collapse. Different names at one point are all kept.
    """
    usable = points.filter(
        F.col("city_name").isNotNull() & F.col("w_lat").isNotNull() & F.col("w_lon").isNotNull()
    )
    best = usable.groupBy("city_name").agg(F.min(F.struct("w_lat", "w_lon")).alias("_p"))
    return best.select("city_name", F.col("_p.w_lat").alias("w_lat"), F.col("_p.w_lon").alias("w_lon"))


def station_candidates(fetches: DataFrame, box: BoundingBox = FINLAND_BOX) -> DataFrame:
    """Positions inside the box with a station id, each with the batch time of its landed row."""
    return parse_stations(fetches, box, keep=("ingest_timestamp",)).filter(
        F.col("station_id").isNotNull()
    )


def current_stations(fetches: DataFrame, box: BoundingBox = FINLAND_BOX) -> DataFrame:
    """One deterministic position per station: the newest fetch wins.

    Among positions of the newest fetch the smallest latitude, then longitude, wins, so a feature
    listed twice counts once and a station that moved takes its newest position. Partial
    aggregation keeps one candidate per station and task before the shuffle.
    """
    cand = station_candidates(fetches, box)
    ranked = cand.select(
        "station_id",
        F.struct(
            (-F.unix_micros("ingest_timestamp")).alias("age"),
            F.col("latitude"),
            F.col("longitude"),
            F.col("ingest_timestamp"),
        ).alias("_k"),
    )
    best = ranked.groupBy("station_id").agg(F.min("_k").alias("_k"))
    return best.select(
        "station_id",
        F.col("_k.longitude").alias("longitude"),
        F.col("_k.latitude").alias("latitude"),
        F.col("_k.ingest_timestamp").alias("ingest_timestamp"),
    )
