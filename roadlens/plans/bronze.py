"""Landing jobs: captured feed responses into the raw tables, and the weather request list."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens import config
from roadlens.functions.urls import weather_request_url
from roadlens.operators import ingest
from roadlens.operators.dimensions import location_dimension
from roadlens.operators.materialize import materialize
from roadlens.plans.publish import API_RESPONSES, BRONZE_STATIONS, BRONZE_TRAFFIC, BRONZE_WEATHER, publish
from roadlens.sources.inputs import Inputs
from roadlens.sources.store import TableStore


def land_traffic_feed_job(
    spark: SparkSession,
    root: str,
    mode: str = "overwrite",
    tag: str = config.TRAFFIC_TAG,
    database: str | None = None,
) -> DataFrame:
    """The raw traffic table after landing every captured traffic run in batch-time order.

    With a database, the raw traffic table is written with its schema enforced and left as it
    was when no run succeeded.
    """
    landed = ingest.landed_traffic(Inputs(spark, root).api_responses, mode, tag)
    return publish(landed, database, BRONZE_TRAFFIC, "append" if mode == "append" else "overwrite_if_nonempty")


def land_station_feed_job(
    spark: SparkSession, root: str, tag: str = config.STATIONS_TAG, database: str | None = None
) -> DataFrame:
    """The raw station table: the newest successful station run (written, schema enforced)."""
    landed = ingest.landed_stations(Inputs(spark, root).api_responses, tag)
    return publish(landed, database, BRONZE_STATIONS, "overwrite_if_nonempty")


def land_weather_feed_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """The raw weather table: the kept responses of the newest run that kept any.

    With a database, the table is overwritten (schema enforced) and left untouched when no
    response succeeded.
    """
    landed = ingest.landed_weather(Inputs(spark, root).api_responses)
    return publish(landed, database, BRONZE_WEATHER, "overwrite_if_nonempty")


def weather_request_urls_job(
    spark: SparkSession, root: str, base: str = config.WEATHER_ENDPOINT
) -> DataFrame:
    """One forecast request URL per location of the dimension that also drives matching."""
    locations = location_dimension(Inputs(spark, root).weather_points)
    return locations.select("city_name", weather_request_url(F.col("w_lat"), F.col("w_lon"), base).alias("url"))


def fetch_weather_run(
    spark: SparkSession,
    root: str,
    database: str,
    run_started_at,
    transport: ingest.Transport | None = None,
    base: str = config.WEATHER_ENDPOINT,
    partitions: int = 4,
) -> bool:
    """Fetch the current weather of every location once and land the successful answers.

    One request per location of the dimension, sent from ``partitions`` executor tasks with the
    per-partition pause. Every captured response, failed or not, is appended to
    ``api_responses`` first (the fetch runs exactly once), then the status-200 answers replace
    the raw weather table; a run where every request failed leaves the table as it was.
    Returns whether the raw table was written.
    """
    locations = location_dimension(Inputs(spark, root).weather_points)
    requests = locations.repartition(partitions).select(
        ingest.new_ingest_id().alias("request_id"),
        "city_name",
        weather_request_url(F.col("w_lat"), F.col("w_lon"), base).alias("request_url"),
        F.lit(run_started_at).cast("timestamp").alias("run_started_at"),
    )
    return _land_fetched(spark, database, ingest.fetch(requests, transport), "weather", BRONZE_WEATHER)


def fetch_feed_run(
    spark: SparkSession,
    database: str,
    feed: str,
    url: str,
    run_started_at,
    transport: ingest.Transport | None = None,
    mode: str = "overwrite",
) -> bool:
    """Fetch the traffic or station feed once and land the response when it succeeded."""
    requests = spark.createDataFrame([(url,)], "request_url string").select(
        ingest.new_ingest_id().alias("request_id"),
        F.lit(None).cast("string").alias("city_name"),
        "request_url",
        F.lit(run_started_at).cast("timestamp").alias("run_started_at"),
    )
    table = BRONZE_TRAFFIC if feed == "traffic" else BRONZE_STATIONS
    return _land_fetched(spark, database, ingest.fetch(requests, transport), feed, table, mode)


def _land_fetched(
    spark: SparkSession, database: str, fetched: DataFrame, feed: str, table: str, mode: str = "overwrite"
) -> bool:
    """Record the captured responses of one run, then land the ones the landing rule keeps."""
    store = TableStore(spark, database)
    responses = materialize(
        fetched.select(
            F.col("request_id").alias("response_id"),
            F.lit(str(uuid.uuid4())).alias("run_id"),
            F.lit(feed).alias("feed"),
            "city_name", "request_url", "status_code", "body", "run_started_at", "received_at",
        )
    )
    store.append(responses, API_RESPONSES)
    return ingest.land_run(responses, store, feed, table, mode)
