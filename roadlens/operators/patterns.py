"""Patterns in a station's own series: lasting changes of speed, and sensors stuck on one value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.times import utc_date, utc_hour_of_day
from roadlens.operators.dashboards import station_hours
from roadlens.operators.quality import deduplicate_readings

#: Sums of squares that differ by less are equal.
EQUAL = 1e-9


def lasting_speed_changes(report: DataFrame, period_days: int = 7) -> DataFrame:
    """The day that best splits each station's days into a slower and a faster period.

    Hours are compared with the station's mean at the same hour of day, so that days with other
    hours missing stay comparable. Windows hold the days of one station, or of one of its hours.
    """
    usual = F.avg("speed").over(Window.partitionBy("station_id", utc_hour_of_day("match_hour")))
    hours = station_hours(report).withColumn("deviation", F.col("speed") - usual)
    days = hours.groupBy("station_id", utc_date("match_hour").alias("day")).agg(F.avg("deviation").alias("value"))
    station = Window.partitionBy("station_id")
    before = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    splits = days.select(
        "station_id", "day",
        F.count("value").over(before).alias("earlier"),
        F.sum("value").over(before).alias("earlier_sum"),
        F.count("value").over(station).alias("days"),
        F.sum("value").over(station).alias("sum"),
        F.sum(F.col("value") ** 2).over(station).alias("squares"),
    )
    later, later_sum = F.col("days") - F.col("earlier"), F.col("sum") - F.col("earlier_sum")
    possible = splits.filter((F.col("earlier") >= period_days) & (later >= period_days))
    means = possible.withColumns({"earlier_mean": F.col("earlier_sum") / F.col("earlier"), "later_mean": later_sum / later})
    rest = F.col("squares") - F.col("earlier") * F.col("earlier_mean") ** 2 - later * F.col("later_mean") ** 2
    rated = means.withColumn("rest", F.greatest(rest, F.lit(0.0))).withColumn("least", F.min("rest").over(station))
    best = rated.filter(F.col("rest") < F.col("least") + EQUAL).groupBy("station_id").agg(
        F.min_by(F.struct("*"), "day").alias("best")
    ).select("best.*")
    whole = F.col("squares") - F.col("sum") ** 2 / F.col("days")
    return best.select(
        "station_id", "days", F.col("day").alias("changed_on"),
        (F.col("later_mean") - F.col("earlier_mean")).alias("change_kmh"),
        F.when(whole >= EQUAL, 1 - F.col("rest") / whole).alias("explained"),
    )


def _runs(rows: DataFrame, keys: list[str], starts_run) -> DataFrame:
    """Neighbouring rows (``value``, ``n``, ``since``, ``until``) per ``keys`` joined into runs."""
    order = Window.partitionBy(*keys).orderBy("since")
    numbered = rows.withColumn("starts", F.coalesce(starts_run(order), F.lit(True)).cast("int"))
    numbered = numbered.withColumn("run", F.sum("starts").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.first("value").alias("value"), F.sum("n").alias("n"), F.min("since").alias("since"), F.max("until").alias("until")
    )


def frozen_sensors(readings: DataFrame) -> DataFrame:
    """The longest time that each sensor kept repeating one value.

    Runs are found per sensor and day, so that a busy sensor is no burden to one task. Of each day
    only the first and last run, which may go on, and the longest one are kept to be joined.
    """
    sensor = ["station_id", "sensor_name"]
    measured = deduplicate_readings(readings).dropna(subset=[*sensor, "measured_time", "sensor_value"])
    rows = measured.select(
        *sensor, utc_date("measured_time").alias("day"), F.col("sensor_value").alias("value"),
        F.lit(1).cast("long").alias("n"), F.col("measured_time").alias("since"), F.col("measured_time").alias("until"),
    )
    runs = _runs(rows, [*sensor, "day"], lambda order: F.lag("value").over(order) != F.col("value"))
    run = F.struct("value", "n", "since", "until")
    longest = F.max_by(run, F.struct("n", -F.unix_micros("since")))
    days = runs.groupBy(*sensor, "day").agg(
        F.min_by(run, "since").alias("first"), F.max_by(run, "since").alias("last"), longest.alias("longest"),
        F.count(F.lit(1)).alias("runs"), F.sum("n").alias("measurements"),
    )
    edges = F.when(F.col("runs") == 1, F.array("first")).otherwise(F.array("first", "last"))
    open_runs = days.select(*sensor, "day", F.explode(edges).alias("edge")).select(*sensor, "day", "edge.*")
    joined = _runs(
        open_runs, sensor, lambda order: (F.lag("value").over(order) != F.col("value")) | (F.lag("day").over(order) == F.col("day"))
    )
    candidates = joined.select(*sensor, run.alias("found"), F.lit(0).cast("long").alias("measurements")).unionByName(
        days.select(*sensor, F.col("longest").alias("found"), "measurements")
    )
    best = F.max_by("found", F.struct("found.n", -F.unix_micros("found.since"))).alias("found")
    return candidates.groupBy(*sensor).agg(F.sum("measurements").alias("measurements"), best).select(
        *sensor, "measurements", F.col("found.n").alias("run_length"), F.col("found.value").alias("frozen_value"),
        F.col("found.since").alias("frozen_from"), F.col("found.until").alias("frozen_to"),
    )
