"""Weather request URLs built from location coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens import config


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def coordinate_text(value) -> Column:
    """Shortest plain decimal text that reads back to the same double (60.17, 25.0, 0.0001).

    Going through a decimal keeps the digits of the double's shortest form but never switches
    to exponent notation; trailing zeros are dropped, keeping one digit after the point.
    """
    digits = _c(value).cast("double").try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(digits, "0+$", "")
    return F.when(trimmed.endswith("."), F.concat(trimmed, F.lit("0"))).otherwise(trimmed)


def weather_request_url(lat, lon, base: str = config.WEATHER_ENDPOINT) -> Column:
    """Forecast URL for one point: six current variables, wind in km/h, automatic time zone."""
    return F.concat(
        F.lit(base),
        F.lit("?latitude="),
        coordinate_text(lat),
        F.lit("&longitude="),
        coordinate_text(lon),
        F.lit(config.WEATHER_QUERY_SUFFIX),
    )
