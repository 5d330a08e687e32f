"""Cleaning jobs: flatten the landed feeds into typed tables, and inspect the payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import parse
from roadlens.plans.publish import SILVER_STATIONS, SILVER_TRAFFIC, SILVER_WEATHER, publish
from roadlens.sources.inputs import Inputs


def parse_traffic_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """One typed row per sensor reading of every landed traffic payload."""
    return publish(parse.parse_traffic(Inputs(spark, root).traffic_fetches), database, SILVER_TRAFFIC)


def parse_weather_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """One typed row per landed weather response."""
    return publish(parse.parse_weather(Inputs(spark, root).weather_fetches), database, SILVER_WEATHER)


def parse_stations_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Station ids and positions inside the Finland box from the landed station feed."""
    return publish(parse.parse_stations(Inputs(spark, root).station_fetches), database, SILVER_STATIONS)


def first_record_check_job(spark: SparkSession, root: str) -> DataFrame:
    """The first station or feature of every landed traffic and station payload, as JSON text."""
    src = Inputs(spark, root)
    return parse.first_records(src.traffic_fetches, src.station_fetches)
