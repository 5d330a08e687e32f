"""Sensor selection and the long-to-wide station metrics (mean speed, total volume)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens import config

METRIC_COLUMNS = ["measured_time", "station_id", "avg_speed_kmh", "total_volume_cars"]


def is_speed(name: Column | str, token: str = config.SPEED_TOKEN) -> Column:
    """Sensor name marks a mean-speed sensor (case-sensitive substring)."""
    return (F.col(name) if isinstance(name, str) else name).contains(token)


def is_volume(name: Column | str, token: str = config.VOLUME_TOKEN) -> Column:
    """Sensor name marks a vehicle-pass sensor (case-sensitive substring)."""
    return (F.col(name) if isinstance(name, str) else name).contains(token)


def selection_test(
    name: Column | str,
    window: str = config.WINDOW_TOKEN,
    speed: str = config.SPEED_TOKEN,
    volume: str = config.VOLUME_TOKEN,
) -> Column:
    """Name holds the window token and a speed or volume token (NULL for a NULL name)."""
    n = F.col(name) if isinstance(name, str) else name
    return n.contains(window) & (n.contains(speed) | n.contains(volume))


def is_selected(name: Column | str, **tokens: str) -> Column:
    """Like ``selection_test`` but false, not NULL, for a NULL name."""
    return F.coalesce(selection_test(name, **tokens), F.lit(False))


def select_sensors(readings: DataFrame, **tokens: str) -> DataFrame:
    """Keep the 60-minute mean-speed and vehicle-pass readings; units are not looked at.

    The substring tests reach the Parquet scan as pushed filters (a NULL name fails them).
    """
    return readings.filter(selection_test("sensor_name", **tokens))


def speed_metric(mean: Column) -> Column:
    """Mean speed rounded half away from zero to one decimal."""
    return mean.try_cast("decimal(10,1)")


def volume_metric(total: Column) -> Column:
    """Summed volume truncated toward zero to a whole number."""
    return total.try_cast("bigint")


def station_metrics(
    readings: DataFrame,
    speed_token: str = config.SPEED_TOKEN,
    volume_token: str = config.VOLUME_TOKEN,
    window_token: str = config.WINDOW_TOKEN,
) -> DataFrame:
    """One wide row per (measured_time, station_id) from the selected readings.

    ``avg_speed_kmh`` is the mean of the speed sensors, ``total_volume_cars`` the truncated sum
    of the volume sensors; each is NULL when the group has none. Every repeated reading counts
    again. Grouping is partial before the shuffle, so a busy station's many rows combine inside
    each task and spread over partitions by their time.
    """
    sel = select_sensors(
        readings.select("measured_time", "station_id", "sensor_name", "sensor_value"),
        window=window_token, speed=speed_token, volume=volume_token,
    )
    name = F.col("sensor_name")
    agg = sel.groupBy("measured_time", "station_id").agg(
        F.avg(F.when(name.contains(speed_token), F.col("sensor_value"))).alias("_speed"),
        F.sum(F.when(name.contains(volume_token), F.col("sensor_value"))).alias("_volume"),
    )
    return agg.select(
        "measured_time",
        "station_id",
        speed_metric(F.col("_speed")).alias("avg_speed_kmh"),
        volume_metric(F.col("_volume")).alias("total_volume_cars"),
    )


PARTIAL_SUMS = ["speed_sum", "speed_n", "volume_sum", "volume_n"]


def metric_partials(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Sums and counts of speed and volume per (measured_time, station_id), which can be added up.

    As a streaming aggregation the sums live in the state store and each micro-batch emits the
    groups it changed, with their new totals. No watermark: a late reading still updates its
    group, however old it is.
    """
    speed = F.when(is_speed("sensor_name"), F.col("sensor_value"))
    volume = F.when(is_volume("sensor_name"), F.col("sensor_value"))
    keys = ["measured_time", "station_id", *extra_keys]
    return select_sensors(readings.select(*keys, "sensor_name", "sensor_value")).groupBy(*keys).agg(
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speed_n"),
        F.sum(volume).alias("volume_sum"),
        F.count(volume).alias("volume_n"),
    )


def _metrics(sums: str = "") -> tuple[Column, Column]:
    """Mean speed and truncated volume from partial sums, NULL without values."""
    speed_n, volume_n = F.col(f"{sums}speed_n"), F.col(f"{sums}volume_n")
    return (
        speed_metric(F.when(speed_n > 0, F.col(f"{sums}speed_sum") / speed_n)),
        volume_metric(F.when(volume_n > 0, F.col(f"{sums}volume_sum"))),
    )


def metrics_from_partials(partials: DataFrame) -> DataFrame:
    """Station metrics from running sums."""
    speed, volume = _metrics()
    return partials.select(
        "measured_time", "station_id", speed.alias("avg_speed_kmh"), volume.alias("total_volume_cars")
    )


def restated_metrics(readings: DataFrame) -> DataFrame:
    """Station metrics that changed after their first landing, with the first and the final figures.

    The first figures count only the readings of the earliest landing, the final ones all of them.
    Rows without a station or time are left out.
    """
    known = readings.filter(F.col("station_id").isNotNull() & F.col("measured_time").isNotNull())
    totals = metric_partials(known, "ingest_timestamp").groupBy("measured_time", "station_id").agg(
        F.min("ingest_timestamp").alias("first_landed"),
        F.max("ingest_timestamp").alias("last_landed"),
        F.count("ingest_timestamp").alias("batches"),
        F.min_by(F.struct(*PARTIAL_SUMS), "ingest_timestamp").alias("first"),
        *[F.sum(c).alias(c) for c in PARTIAL_SUMS],
    )
    (first_speed, first_volume), (final_speed, final_volume) = _metrics("first."), _metrics()
    return totals.select(
        "measured_time", "station_id", "first_landed", "last_landed", "batches",
        first_speed.alias("first_speed"), final_speed.alias("final_speed"),
        first_volume.alias("first_volume"), final_volume.alias("final_volume"),
    ).filter(
        ~F.col("first_speed").eqNullSafe(F.col("final_speed"))
        | ~F.col("first_volume").eqNullSafe(F.col("final_volume"))
    )
