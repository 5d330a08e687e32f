"""Rebuild every cleaned and reporting table from the stored raw feeds, without fetching.

The raw tables keep every response verbatim, so any change to parsing or labelling can be
replayed over the whole history. Each layer is written and read back before the next one is
computed: the written table cuts the lineage, so a lost executor only recomputes its own layer.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import enrich, ingest, parse, report
from roadlens.operators.dimensions import location_dimension
from roadlens.plans.publish import (
    BRONZE_STATIONS,
    BRONZE_TRAFFIC,
    BRONZE_WEATHER,
    GOLD_ENRICHED,
    GOLD_REPORT,
    LOCATIONS,
    SILVER_STATIONS,
    SILVER_TRAFFIC,
    SILVER_WEATHER,
)
from roadlens.sources.inputs import Inputs
from roadlens.sources.store import TableStore, new_database


def rebuild_from_raw(
    traffic_fetches: DataFrame,
    station_fetches: DataFrame,
    weather_fetches: DataFrame,
    weather_points: DataFrame,
    store: TableStore,
) -> DataFrame:
    """Write the cleaned tables, the location dimension and both gold tables; return the report.

    Every written table is replaced, rows and schema; the raw tables are only read. The station
    position and the weather snapshot follow the enrichment rules (newest fetch per station,
    newest batch with the smallest ingest id per location), so they are derived from the raw
    feeds, while the readings come from the cleaned traffic table.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        # The cleaned tables depend only on the raw ones, so they are written as concurrent jobs.
        traffic_job = pool.submit(store.replace, parse.parse_traffic(traffic_fetches), SILVER_TRAFFIC)
        weather_job = pool.submit(store.replace, parse.parse_weather(weather_fetches), SILVER_WEATHER)
        stations_job = pool.submit(store.replace, parse.parse_stations(station_fetches), SILVER_STATIONS)
        locations_job = pool.submit(store.replace, location_dimension(weather_points), LOCATIONS)
        silver_traffic, locations = traffic_job.result(), locations_job.result()
        weather_job.result()
        stations_job.result()
    enriched = enrich.traffic_enriched(silver_traffic, station_fetches, locations, weather_fetches)
    enriched = store.replace(enriched, GOLD_ENRICHED)
    return store.replace(report.congestion_report(enriched), GOLD_REPORT)


def rebuild_from_raw_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Rebuild all derived tables from the raw tables under ``root`` into ``database``.

    Without a database the tables go to a new one kept under the shared checkpoint folder.
    """
    src = Inputs(spark, root)
    store = TableStore(spark, database or new_database(spark))
    return rebuild_from_raw(
        src.traffic_fetches, src.station_fetches, src.weather_fetches, src.weather_points, store
    )


def captured_feeds_to_report_job(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Carry captured feed responses through every stored table to the congestion report.

    All nine tables are built anew in ``database``, by default the session's current one, and each
    stage reads what the one before it stored. Raw rows keep the id of their response, so a second
    run stores the same rows. Failed runs add nothing to the raw tables.
    """
    src = Inputs(spark, root)
    store = TableStore(spark, database)
    responses, response_id = src.api_responses, F.col("response_id")
    traffic = store.replace(ingest.landed_traffic(responses, "append", ingest_id=response_id), BRONZE_TRAFFIC)
    stations = store.replace(ingest.landed_stations(responses, ingest_id=response_id), BRONZE_STATIONS)
    weather = store.replace(ingest.landed_weather(responses, response_id), BRONZE_WEATHER)
    return rebuild_from_raw(traffic, stations, weather, src.weather_points, store)
