"""Weather snapshots: the newest batch, the newest usable row per location, and weather as-of a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.parse import parse_weather

SNAPSHOT_COLUMNS = [
    "city_name", "temperature_c", "snowfall_cm", "wind_speed_kmh", "weather_code", "ingest_timestamp",
]

# At least one of these parsed values makes a weather row usable.
USABLE_VALUES = ["temperature_c", "snowfall_cm", "wind_speed_kmh", "weather_code"]


def newest_batch_time(fetches: DataFrame, ts: str = "ingest_timestamp") -> int | None:
    """The newest landing time of a table in epoch microseconds (None for an empty table).

    Reading one column of the whole table is cheap, and a literal lets the following equality
    filter reach the Parquet scan, where row groups of older batches are skipped. Microseconds
    keep the value exact whatever the local time zone of the process.
    """
    return fetches.agg(F.max(F.unix_micros(ts)).alias("m")).first()["m"]


def time_literal(micros: int | None):
    """A timestamp literal from epoch microseconds (NULL for None), folded to a constant."""
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros))


def latest_batch(df: DataFrame, ts: str = "ingest_timestamp") -> DataFrame:
    """Every row of the single newest batch (rows sharing the greatest ``ts``)."""
    newest = newest_batch_time(df.select(ts), ts)
    if newest is None:
        return df.limit(0)
    return df.filter(F.col(ts) == time_literal(newest))


def latest_weather_snapshot(fetches: DataFrame) -> DataFrame:
    """Parsed weather of the newest batch of the whole table, one row per location name.

    Every landed row counts towards the newest time, parseable or not. A location absent from that
    batch is absent here; a name landed twice keeps the row with the smallest ``ingest_id``.
    """
    batch = latest_batch(fetches.select("ingest_id", "city_name", "raw_payload", "ingest_timestamp"))
    parsed = parse_weather(batch, "ingest_id")
    best = parsed.groupBy("city_name").agg(
        F.min(F.struct("ingest_id", *SNAPSHOT_COLUMNS[1:])).alias("_r")
    )
    return best.select("city_name", *[F.col(f"_r.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]])


def usable_weather(parsed: DataFrame) -> DataFrame:
    """Parsed weather rows carrying at least one usable value."""
    cond = None
    for c in USABLE_VALUES:
        cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
    return parsed.filter(cond)


def latest_weather_per_city(fetches: DataFrame) -> DataFrame:
    """The newest usable weather of each location, whatever batch it came in.

    Ties on the landing time go to the smallest ``ingest_id``.
    """
    parsed = usable_weather(parse_weather(fetches, "ingest_id"))
    best = parsed.groupBy("city_name").agg(
        F.min(
            F.struct((-F.unix_micros("ingest_timestamp")).alias("_age"), "ingest_id", *SNAPSHOT_COLUMNS[1:])
        ).alias("_r"),
    )
    return best.select("city_name", *[F.col(f"_r.{c}").alias(c) for c in SNAPSHOT_COLUMNS[1:]])
