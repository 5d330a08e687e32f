"""Optional writing of a job's result into a named table of a catalog database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadlens.sources.store import TableStore

# Table names of the layers.
API_RESPONSES = "api_responses"
BRONZE_TRAFFIC = "bronze_traffic_raw"
BRONZE_STATIONS = "bronze_stations_raw"
BRONZE_WEATHER = "bronze_weather_raw"
SILVER_TRAFFIC = "silver_traffic"
SILVER_WEATHER = "silver_weather"
SILVER_STATIONS = "silver_stations"
LOCATIONS = "dim_weather_locations"
GOLD_ENRICHED = "gold_traffic_enriched"
GOLD_REPORT = "gold_analytics_ready"


def publish(df: DataFrame, database: str | None, table: str, how: str = "replace") -> DataFrame:
    """Write ``df`` to ``table`` when a database is given and return the stored rows.

    ``how`` is ``replace`` (rows and schema), ``overwrite`` (rows, schema enforced), ``append``
    (schema enforced) or ``overwrite_if_nonempty`` (leave the table when ``df`` is empty).
    Without a database the DataFrame is returned unchanged and nothing is written.
    """
    if database is None:
        return df
    store = TableStore(df.sparkSession, database)
    if how == "replace":
        return store.replace(df, table)
    if how == "overwrite":
        return store.overwrite(df, table)
    if how == "append":
        return store.append(df, table)
    if how == "overwrite_if_nonempty":
        store.overwrite_if_nonempty(df, table)
        return store.read(table) if store.exists(table) else df.limit(0)
    raise ValueError(f"unknown write mode {how!r}")
