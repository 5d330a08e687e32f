"""Dashboard jobs over the congestion report and the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.operators import dashboards as D
from roadlens.operators.clusters import congestion_clusters
from roadlens.operators.dimensions import current_stations
from roadlens.operators.regression import within_group_effects
from roadlens.operators.report import plausible_speed
from roadlens.operators.traffic import restated_metrics
from roadlens.plans.gold import congestion_report_job, traffic_enriched_asof_job, traffic_enriched_job
from roadlens.sources.inputs import Inputs


def congestion_by_region_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Per region and hour: report rows by status, mean speed and total volume."""
    return D.congestion_by_region_hour(congestion_report_job(spark, root))


def probable_cause_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Per region: how often congestion is blamed on weather, on volume, or on nothing known."""
    return D.probable_cause_summary(congestion_report_job(spark, root))


def station_congestion_ranking_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top ``k`` most often congested stations of each region."""
    return D.station_congestion_ranking(congestion_report_job(spark, root), k)


def worst_hours_per_region_job(spark: SparkSession, root: str) -> DataFrame:
    """The three slowest hours of each region by mean reported speed."""
    return D.worst_hours_per_region(congestion_report_job(spark, root))


def hourly_speed_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Typical speed per station and UTC hour of day."""
    return D.hourly_speed_profile(congestion_report_job(spark, root))


def congestion_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive congested hours per station."""
    return D.congestion_episodes(congestion_report_job(spark, root))


def speed_drop_alerts_job(spark: SparkSession, root: str) -> DataFrame:
    """Report rows whose speed fell by 30 km/h or more from the previous report within two hours."""
    return D.speed_drop_alerts(congestion_report_job(spark, root))


def region_daily_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily vehicle volume and reporting stations per region, over all enriched rows."""
    return D.region_daily_volume(traffic_enriched_job(spark, root))


def latest_status_per_station_job(spark: SparkSession, root: str) -> DataFrame:
    """Each station's most recent reported status, speed and cause."""
    return D.latest_status_per_station(congestion_report_job(spark, root))


def region_status_now_job(spark: SparkSession, root: str) -> DataFrame:
    """Stations per region congested, slow or free-flowing at their latest report."""
    return D.region_status_now(D.latest_status_per_station(congestion_report_job(spark, root)))


def approx_speed_quantiles_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile speed per region."""
    return D.approx_speed_quantiles_by_region(congestion_report_job(spark, root))


def approx_distinct_stations_by_region_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reporting stations per region and day."""
    return D.approx_distinct_stations_by_region_day(traffic_enriched_job(spark, root))


def snow_speed_impact_asof_job(spark: SparkSession, root: str) -> DataFrame:
    """Speed and congestion share under snowfall versus dry, with the weather of each moment."""
    return D.snow_speed_impact(traffic_enriched_asof_job(spark, root))


def congestion_clusters_job(spark: SparkSession, root: str, distance: float = 0.1) -> DataFrame:
    """Spatial clusters of stations congested in the same hour."""
    stations = current_stations(Inputs(spark, root).station_fetches)
    return congestion_clusters(congestion_report_job(spark, root), stations, distance)


def weather_code_impact_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean speed and congested share per region and weather code at measurement time."""
    return D.weather_code_impact(traffic_enriched_asof_job(spark, root))


def speed_by_volume_band_job(spark: SparkSession, root: str, band: int = 100) -> DataFrame:
    """Mean speed and congested share per region and band of hourly volume."""
    return D.speed_by_volume_band(congestion_report_job(spark, root), band)


def restated_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    """Station figures that changed after they first landed, before and after."""
    return restated_metrics(Inputs(spark, root).sensor_readings)


def unusual_congestion_job(spark: SparkSession, root: str) -> DataFrame:
    """Congested hours against the same hour on the station's other days."""
    return D.unusual_congestion(congestion_report_job(spark, root))


def road_congestion_by_route_job(spark: SparkSession, root: str) -> DataFrame:
    """Congested share of the reported station-hours per road number."""
    return D.road_congestion_by_route(congestion_report_job(spark, root), Inputs(spark, root)("station_roads"))


def slowdown_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """How much volume, snowfall, temperature and wind each change speeds at a station."""
    rows = plausible_speed(traffic_enriched_asof_job(spark, root)).dropna(subset=["total_volume_cars", "temperature"])
    factors = ["total_volume_cars", "snowfall", "temperature", "wind_speed"]
    return within_group_effects(rows, "station_id", "avg_speed_kmh", factors)
