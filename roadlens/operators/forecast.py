"""A forecast of station speeds one hour ahead, tried on the newest hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens import config
from roadlens.functions.times import utc_hour_of_day
from roadlens.operators.materialize import materialize
from roadlens.operators.regression import within_group_effects

#: Hours that a station's own mean must outweigh before it counts as much as what is usual elsewhere.
STATION_PRIOR, HOUR_PRIOR = 3.0, 2.0
FACTORS = ["last_hour", "last_day", "last_week", "snowfall"]


def usual_speed(known: DataFrame, hours: DataFrame) -> DataFrame:
    """``hours`` with ``usual``: a station's speed at that hour of day, learnt from ``known`` hours.

    It starts from all stations' mean at the hour, moves by what sets the station apart, and then
    by what sets the station's hour apart, each the further the more hours tell of it.
    """
    clock = utc_hour_of_day("match_hour").alias("clock")
    known = known.select("station_id", clock, "speed")
    everywhere = known.groupBy("clock").agg(F.avg("speed").alias("clock_mean"))
    known = known.join(F.broadcast(everywhere), "clock").withColumn("apart", F.col("speed") - F.col("clock_mean"))
    stations = known.groupBy("station_id").agg((F.sum("apart") / (F.count("apart") + STATION_PRIOR)).alias("station_apart"))
    known = known.join(stations, "station_id").withColumn("apart", F.col("apart") - F.col("station_apart"))
    own = known.groupBy("station_id", "clock").agg((F.sum("apart") / (F.count("apart") + HOUR_PRIOR)).alias("hour_apart"))
    # Without any known hour the middle of the plausible speeds has to do.
    anywhere = everywhere.agg(F.coalesce(F.avg("clock_mean"), F.lit((config.SPEED_MIN + config.SPEED_MAX) / 2)).alias("mean"))
    found = (
        hours.withColumn("clock", clock)
        .join(F.broadcast(everywhere), "clock", "left")
        .join(stations, "station_id", "left")
        .join(own, ["station_id", "clock"], "left")
        .withColumn("mean", F.lit(anywhere.first()[0]))
    )
    apart = [F.coalesce(F.col(c), F.lit(0.0)) for c in ("station_apart", "hour_apart")]
    return found.select(*hours.columns, (F.coalesce("clock_mean", "mean") + apart[0] + apart[1]).alias("usual"))


def with_recent_deviations(hours: DataFrame) -> DataFrame:
    """Add how far the station was from its usual speed an hour and a day ago, and over the last week.

    Only earlier hours are looked at; 0 where there are none. A window holds one station's hours.
    """
    deviation = F.col("speed") - F.col("usual")
    station = Window.partitionBy("station_id").orderBy(F.floor(F.unix_seconds("match_hour") / 3600))

    def mean(first: int, last: int) -> Column:
        return F.coalesce(F.avg("deviation").over(station.rangeBetween(-first, -last)), F.lit(0.0))

    return hours.withColumn("deviation", deviation).withColumns(
        {"last_hour": mean(1, 1), "last_day": mean(24, 24), "last_week": mean(168, 1)}
    )


def next_hour_speed_forecast(hours: DataFrame, test_hours: int = 168) -> DataFrame:
    """Predicted and actual speed of every station in the newest ``test_hours`` hours.

    ``hours`` has ``station_id``, ``match_hour``, ``speed`` and the ``snowfall`` known when the hour
    began. The model learns from hours before the test period alone: usual speeds, and by least
    squares how far recent deviations and snow carry over. A prediction then uses earlier hours only.
    """
    hours = materialize(hours)
    newest = hours.agg(F.max(F.unix_seconds("match_hour"))).first()[0] or 0
    is_test = F.unix_seconds("match_hour") > newest - test_hours * 3600
    rows = materialize(with_recent_deviations(usual_speed(hours.filter(~is_test), hours)))
    learnt = rows.filter(~is_test).withColumn("clock", utc_hour_of_day("match_hour"))
    effects = {r.factor: r.effect or 0.0 for r in within_group_effects(learnt, "clock", "deviation", FACTORS).collect()}
    predicted = sum((F.col(factor) * effects[factor] for factor in FACTORS), F.col("usual"))
    predicted = F.greatest(F.lit(config.SPEED_MIN), F.least(F.lit(config.SPEED_MAX), predicted))
    return rows.filter(is_test).select(
        "station_id", "match_hour", F.col("speed").alias("actual_speed"), predicted.alias("predicted_speed")
    )
