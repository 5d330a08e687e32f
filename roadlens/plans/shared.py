"""Inputs several jobs build the same way."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators.dimensions import current_stations, location_dimension
from roadlens.operators.materialize import materialize
from roadlens.sources.inputs import Inputs


def stations_and_locations(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, int]:
    """Current stations, the location dimension and its row count, built as concurrent jobs."""
    src = Inputs(spark, root)
    with ThreadPoolExecutor(max_workers=2) as pool:
        stations_job = pool.submit(lambda: materialize(current_stations(src.station_fetches)))
        locations_job = pool.submit(lambda: materialize(location_dimension(src.weather_points)))
        stations, locations = stations_job.result(), locations_job.result()
    return stations, locations, locations.count()
