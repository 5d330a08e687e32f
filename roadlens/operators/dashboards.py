"""Dashboard aggregates over the enriched and report tables.

All of them group by region, station or hour; Spark combines partial aggregates inside each
task before the shuffle, so a busy region or station costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.times import utc_date, utc_hour_of_day
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize
from roadlens.operators.sequences import previous_row


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def congestion_by_region_hour(report: DataFrame) -> DataFrame:
    """Per region and hour: rows by status, mean speed and total volume."""
    status = F.col("traffic_status")
    return report.groupBy("region_name", "match_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(status == "CONGESTED").alias("congested"),
        _count_if(status == "SLOW").alias("slow"),
        _count_if(status == "FREE_FLOW").alias("free_flow"),
        F.avg(F.col("avg_speed_kmh").cast("double")).alias("mean_speed"),
        F.sum("total_volume_cars").alias("total_volume"),
    )


def probable_cause_summary(report: DataFrame) -> DataFrame:
    """Per region: how often congestion is blamed on weather, volume, or nothing known."""
    cause = F.col("probable_cause")
    agg = report.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(cause == "WEATHER_IMPACT").alias("weather_impact"),
        _count_if(cause == "HIGH_VOLUME").alias("high_volume"),
        _count_if(cause == "UNKNOWN_CONGESTION").alias("unknown_congestion"),
        _count_if(cause == "NORMAL").alias("normal"),
    )
    congested = F.col("weather_impact") + F.col("high_volume") + F.col("unknown_congestion")
    return agg.withColumn(
        "weather_share",
        F.when(congested > 0, F.col("weather_impact").cast("double") / congested.cast("double")),
    )


def station_congestion_ranking(report: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` stations per region by number of congested report rows.

    Counting first leaves one row per station, so the ranking window sorts stations, not rows.
    """
    counts = (
        report.filter(F.col("traffic_status") == "CONGESTED")
        .groupBy("region_name", "station_id")
        .agg(F.count(F.lit(1)).alias("congested_rows"))
    )
    w = Window.partitionBy("region_name").orderBy(F.col("congested_rows").desc(), F.col("station_id").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("region_name", F.col("rank").cast("int").alias("rank"), "station_id", "congested_rows")


def worst_hours_per_region(report: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hours of each region with the lowest mean speed, ties to the earlier hour."""
    hourly = (
        report.filter(F.col("match_hour").isNotNull())
        .groupBy("region_name", "match_hour")
        .agg(
            F.avg(F.col("avg_speed_kmh").cast("double")).alias("mean_speed"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    w = Window.partitionBy("region_name").orderBy(F.col("mean_speed").asc_nulls_last(), F.col("match_hour").asc())
    ranked = hourly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("region_name", F.col("rank").cast("int").alias("rank"), "match_hour", "mean_speed", "rows")


def hourly_speed_profile(report: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: rows, mean, min and max speed."""
    timed = report.filter(F.col("measured_time").isNotNull())
    return timed.groupBy("station_id", utc_hour_of_day("measured_time").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col("avg_speed_kmh").cast("double")).alias("mean_speed"),
        F.min("avg_speed_kmh").alias("min_speed"),
        F.max("avg_speed_kmh").alias("max_speed"),
    )


def region_daily_volume(enriched: DataFrame) -> DataFrame:
    """Per region and UTC day: rows, distinct reporting stations and summed volume."""
    return enriched.groupBy("region_name", utc_date("measured_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("station_id").alias("stations"),
        F.sum("total_volume_cars").alias("volume"),
    )


def latest_status_per_station(report: DataFrame) -> DataFrame:
    """Each station's newest report row: time, region, speed, status and cause."""
    timed = report.filter(F.col("measured_time").isNotNull())
    fields = ("measured_time", "region_name", "avg_speed_kmh", "traffic_status", "probable_cause")
    best = timed.groupBy("station_id").agg(
        F.max_by(F.struct(*fields), F.col("measured_time")).alias("_r")
    )
    return best.select("station_id", *[F.col(f"_r.{c}").alias(c) for c in fields])


def region_status_now(latest: DataFrame) -> DataFrame:
    """Per region: stations congested, slow or free-flowing at their newest report."""
    status = F.col("traffic_status")
    return latest.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("stations"),
        _count_if(status == "CONGESTED").alias("congested"),
        _count_if(status == "SLOW").alias("slow"),
        _count_if(status == "FREE_FLOW").alias("free_flow"),
    )


def speed_drop_alerts(report: DataFrame, drop_kmh: float = 30.0, within_hours: float = 2.0) -> DataFrame:
    """Rows whose speed fell by at least ``drop_kmh`` from the station's previous report.

    The previous report is the one with the greatest earlier time, and must lie within
    ``within_hours``.
    """
    timed = report.filter(F.col("measured_time").isNotNull()).select(
        "station_id", "measured_time", F.col("avg_speed_kmh").alias("speed")
    )
    with_prev = previous_row(timed, "station_id", "measured_time", ["speed"], within_hours)
    drop = F.col("prev_speed").cast("double") - F.col("speed").cast("double")
    return with_prev.filter(
        F.col("prev_time").isNotNull() & ((F.col("prev_speed") - F.col("speed")) >= F.lit(drop_kmh))
    ).select("station_id", "measured_time", "prev_time", "prev_speed", "speed", drop.alias("drop_kmh"))


def congestion_episodes(report: DataFrame) -> DataFrame:
    """Runs of consecutive congested hours per station, as start, end and length.

    Gaps-and-islands: within a station the distinct congested hours are numbered in order;
    hour index minus row number is constant along a run of consecutive hours.
    """
    hours = (
        report.filter((F.col("traffic_status") == "CONGESTED") & F.col("match_hour").isNotNull())
        .select("station_id", "match_hour", "region_name")
        .groupBy("station_id", "match_hour")
        .agg(F.min("region_name").alias("region_name"))
    )
    w = Window.partitionBy("station_id").orderBy("match_hour")
    idx = F.floor(F.unix_seconds("match_hour") / 3600)
    islands = hours.withColumn("_grp", idx - F.row_number().over(w))
    return islands.groupBy("station_id", "_grp").agg(
        F.min("match_hour").alias("episode_start"),
        F.max("match_hour").alias("episode_end"),
        F.count(F.lit(1)).alias("hours"),
        F.min("region_name").alias("region_name"),
    ).drop("_grp")


def approx_speed_quantiles_by_region(report: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of speed per region (rank error about 1/accuracy)."""
    speed = F.col("avg_speed_kmh").cast("double")
    return report.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(speed, 0.5, accuracy).alias("p50"),
        F.percentile_approx(speed, 0.9, accuracy).alias("p90"),
    )


def approx_distinct_stations_by_region_day(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per region and UTC day (HyperLogLog++)."""
    timed = enriched.filter(F.col("measured_time").isNotNull())
    return timed.groupBy("region_name", utc_date("measured_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("station_id", rsd).alias("approx_stations"),
    )


def snow_speed_impact(enriched_asof: DataFrame) -> DataFrame:
    """Per region and snowy or not: rows, mean speed and share of congested rows."""
    s = F.col("avg_speed_kmh")
    plausible = enriched_asof.filter((s > 0) & (s < 150))
    return plausible.groupBy("region_name", (F.col("snowfall") > 0).alias("snowy")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(s.cast("double")).alias("mean_speed"),
        F.avg(F.when(s < 60, 1.0).otherwise(0.0)).alias("congested_share"),
    )


def weather_code_impact(enriched_asof: DataFrame) -> DataFrame:
    """Per region and weather code at measurement time: rows, mean speed, congested share.

    Shows which weather, beyond snowfall, goes with slow traffic. Plausible speeds only; rows
    without weather have code 0.
    """
    s = F.col("avg_speed_kmh")
    plausible = enriched_asof.filter((s > 0) & (s < 150))
    return plausible.groupBy("region_name", "weather_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(s.cast("double")).alias("mean_speed"),
        F.avg(F.when(s < 60, 1.0).otherwise(0.0)).alias("congested_share"),
    )


def speed_by_volume_band(report: DataFrame, band: int = 100) -> DataFrame:
    """Per region and volume band: rows, mean speed and congested share (speed-flow relation).

    ``volume_band`` is the lower edge of the band of ``band`` vehicles per hour that holds the
    row's volume; rows without volume are left out. Speed falling as volume rises marks
    congestion caused by demand rather than by weather or incidents.
    """
    with_volume = report.filter(F.col("total_volume_cars").isNotNull())
    bucket = (F.floor(F.col("total_volume_cars") / band) * band).cast("bigint")
    s = F.col("avg_speed_kmh")
    return with_volume.groupBy("region_name", bucket.alias("volume_band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(s.cast("double")).alias("mean_speed"),
        F.avg(F.when(F.col("traffic_status") == "CONGESTED", 1.0).otherwise(0.0)).alias("congested_share"),
    )


def station_hours(report: DataFrame) -> DataFrame:
    """One row per station and hour with reports: region, mean speed, and whether it was congested."""
    return report.filter(F.col("match_hour").isNotNull()).groupBy("station_id", "match_hour").agg(
        F.min("region_name").alias("region_name"),
        F.avg(F.col("avg_speed_kmh").cast("double")).alias("speed"),
        F.max(F.col("traffic_status") == "CONGESTED").alias("congested"),
    )


def unusual_congestion(report: DataFrame) -> DataFrame:
    """Congested station-hours set against the same UTC hour on the station's other days.

    ``usual_speed`` is the mean over those days, NULL when there are none. A window holds one row
    per day of one station and hour of day.
    """
    peers = Window.partitionBy("station_id", utc_hour_of_day("match_hour"))
    others = F.count(F.lit(1)).over(peers) - 1
    usual = F.when(others > 0, (F.sum("speed").over(peers) - F.col("speed")) / others)
    return station_hours(report).select(
        "station_id", "match_hour", "region_name", "speed", "congested",
        usual.alias("usual_speed"),
        others.alias("other_days"),
        (F.sum(F.col("congested").cast("bigint")).over(peers) - 1).alias("congested_days"),
    ).filter("congested").drop("congested")


def road_congestion_by_route(report: DataFrame, station_roads: DataFrame) -> DataFrame:
    """Reported and congested station-hours per road; stations without a road share one NULL row.

    A station belongs to the road it was assigned last, of equal dates the smallest number.
    """
    newest = F.max(F.struct("valid_from", (-F.col("road_number")).alias("negated")))
    roads = station_roads.filter(F.col("road_number").isNotNull()).groupBy("station_id").agg(newest.alias("newest"))
    roads = materialize(roads.select("station_id", (-F.col("newest.negated")).alias("road_number")))
    per_station = station_hours(report).groupBy("station_id").agg(
        F.count(F.lit(1)).alias("station_hours"), F.count_if("congested").alias("congested_hours")
    )
    return per_station.join(broadcast_if_small(roads), "station_id", "left").groupBy("road_number").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("station_hours").alias("station_hours"),
        F.sum("congested_hours").alias("congested_hours"),
        (F.sum("congested_hours") / F.sum("station_hours")).alias("congested_share"),
    )
