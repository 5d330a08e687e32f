"""Rule-based labels of the congestion report.

Rules are tried in order and the first true one wins; a comparison with NULL is never true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens import config


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def traffic_status(
    speed, congested_below: float = config.CONGESTED_BELOW, slow_up_to: float = config.SLOW_UP_TO
) -> Column:
    """CONGESTED below 60, SLOW from 60 to 85 inclusive, otherwise FREE_FLOW."""
    s = _c(speed)
    return (
        F.when(s < congested_below, "CONGESTED")
        .when(s.between(congested_below, slow_up_to), "SLOW")
        .otherwise("FREE_FLOW")
    )


def road_condition(snowfall, temperature) -> Column:
    """SNOWY when it snows; with no snow ICY_COLD below zero, DRY_NORMAL otherwise; else UNKNOWN."""
    snow, temp = _c(snowfall), _c(temperature)
    return (
        F.when(snow > 0, "SNOWY")
        .when((temp < 0) & (snow == 0), "ICY_COLD")
        .when((temp >= 0) & (snow == 0), "DRY_NORMAL")
        .otherwise("UNKNOWN")
    )


def wind_warning(wind, high_above: float = config.HIGH_WIND_ABOVE) -> Column:
    """HIGH_WIND above the threshold (km/h), otherwise NORMAL_WIND."""
    return F.when(_c(wind) > high_above, "HIGH_WIND").otherwise("NORMAL_WIND")


def probable_cause(
    speed,
    snowfall,
    volume,
    congested_below: float = config.CONGESTED_BELOW,
    high_volume_above: float = config.HIGH_VOLUME_ABOVE,
) -> Column:
    """Why a congested row is slow: weather (snow), high volume, or unknown; NORMAL otherwise."""
    s, snow, vol = _c(speed), _c(snowfall), _c(volume)
    congested = s < congested_below
    return (
        F.when(congested & (snow > 0), "WEATHER_IMPACT")
        .when(congested & (vol > high_volume_above), "HIGH_VOLUME")
        .when(congested, "UNKNOWN_CONGESTION")
        .otherwise("NORMAL")
    )
