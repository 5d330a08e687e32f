"""What congestion is blamed on: under other rules, with other weather, and by the time it costs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens import config
from roadlens.functions import labels
from roadlens.functions.times import hour_floor
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.report import plausible_speed

#: Slower traffic loses no more time than traffic at this speed (km/h).
SLOWEST = 5.0


@dataclass(frozen=True)
class ReportRules:
    """Thresholds of the congestion report; with ``icy_roads``, ice explains congestion as snow does."""

    congested_below: float = config.CONGESTED_BELOW
    slow_up_to: float = config.SLOW_UP_TO
    speed_min: float = config.SPEED_MIN
    speed_max: float = config.SPEED_MAX
    high_volume_above: float = config.HIGH_VOLUME_ABOVE
    high_wind_above: float = config.HIGH_WIND_ABOVE
    icy_roads: bool = False

    def labels(self) -> dict[str, Column]:
        """The four labels of an enriched row; NULL where these rules drop the row."""
        speed = F.col("avg_speed_kmh")
        road = labels.road_condition("snowfall", "temperature")
        cause = labels.probable_cause(speed, "snowfall", "total_volume_cars", self.congested_below, self.high_volume_above)
        if self.icy_roads:
            cause = F.when((speed < self.congested_below) & (road == "ICY_COLD"), "WEATHER_IMPACT").otherwise(cause)
        found = {
            "traffic_status": labels.traffic_status(speed, self.congested_below, self.slow_up_to),
            "road_condition": road,
            "wind_warning": labels.wind_warning("wind_speed", self.high_wind_above),
            "probable_cause": cause,
        }
        kept = (speed > self.speed_min) & (speed < self.speed_max)
        return {name: F.when(kept, label) for name, label in found.items()}


def rule_change_impact(enriched: DataFrame, new: ReportRules, old: ReportRules = ReportRules()) -> DataFrame:
    """Per region and label: how many report rows go from which value to which when rules change.

    Both reports are read off the same enriched rows. Rows are counted per combination of labels
    before these are taken apart.
    """
    before, after = old.labels(), new.labels()
    columns = [label.alias(f"{when}_{name}") for when, found in (("old", before), ("new", after)) for name, label in found.items()]
    labelled = enriched.select("region_name", *columns)
    labelled = labelled.filter(F.col("old_traffic_status").isNotNull() | F.col("new_traffic_status").isNotNull())
    counted = labelled.groupBy(*labelled.columns).agg(F.count(F.lit(1)).alias("n"))
    changes = F.array(
        *[
            F.struct(F.lit(name).alias("label"), F.col(f"old_{name}").alias("old_value"), F.col(f"new_{name}").alias("new_value"))
            for name in before
        ]
    )
    pairs = counted.select("region_name", "n", F.explode(changes).alias("change")).select("region_name", "n", "change.*")
    return pairs.groupBy("region_name", "label", "old_value", "new_value").agg(F.sum("n").alias("rows"))


def misjudged_causes(enriched_asof: DataFrame, newest_weather: DataFrame) -> DataFrame:
    """Causes that the report gives for congestion against those that the weather of the time gives.

    ``enriched_asof`` has the weather current at each measurement, ``newest_weather`` the snapshot
    that the report uses, one row per location.
    """
    newest = newest_weather.select(F.col("city_name").alias("region_name"), F.col("snowfall_cm").alias("newest_snowfall"))
    congested = plausible_speed(enriched_asof).filter(F.col("avg_speed_kmh") < config.CONGESTED_BELOW)
    rows = congested.join(broadcast_if_small(newest), "region_name", "left")
    reported, then = (
        labels.probable_cause("avg_speed_kmh", F.coalesce(F.col(snow), F.lit(0.0)), "total_volume_cars")
        for snow in ("newest_snowfall", "snowfall")
    )
    return rows.groupBy("region_name", reported.alias("reported_cause"), then.alias("cause_then")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("weather_time").isNull()).alias("without_weather")
    )


def time_lost_by_cause(enriched_asof: DataFrame, free_percent: int = 85) -> DataFrame:
    """Vehicle-hours that slow traffic costs per kilometre of road, per region and cause.

    A station's free speed is the smallest hourly speed that ``free_percent`` percent of its hours
    don't exceed; windows hold the hours of one station.
    """
    usable = plausible_speed(enriched_asof).filter(F.col("measured_time").isNotNull() & (F.col("total_volume_cars") >= 0))
    hours = usable.groupBy("station_id", hour_floor("measured_time").alias("hour")).agg(
        F.first("region_name").alias("region_name"),
        F.avg(F.col("avg_speed_kmh").cast("double")).alias("speed"),
        F.avg(F.col("total_volume_cars").cast("double")).alias("volume"),
        F.max("snowfall").alias("snowfall"),
    )
    station = Window.partitionBy("station_id")
    up_to = F.count(F.lit(1)).over(station.orderBy("speed").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    enough = 100 * F.col("up_to") >= free_percent * F.count(F.lit(1)).over(station)
    free = F.min(F.when(F.col("enough"), F.col("speed"))).over(station)
    hours = hours.withColumn("up_to", up_to).withColumn("enough", enough).withColumn("free", free)
    lost = F.greatest(F.lit(0.0), F.col("volume") * (1 / F.greatest("speed", F.lit(SLOWEST)) - 1 / F.greatest("free", F.lit(SLOWEST))))
    cause = labels.probable_cause("speed", "snowfall", "volume")
    return hours.groupBy("region_name", cause.alias("probable_cause")).agg(
        F.count(F.lit(1)).alias("station_hours"), F.sum("volume").alias("vehicles"), F.sum(lost).alias("hours_lost_per_km")
    )
