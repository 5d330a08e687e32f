"""Column expressions that style map markers: colour, radius, tooltip and popup text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens import config


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def marker_color(status) -> Column:
    """Red for congested, orange for slow, green for anything else."""
    s = _c(status)
    expr = None
    for value, colour in config.MARKER_COLORS.items():
        expr = F.when(s == value, colour) if expr is None else expr.when(s == value, colour)
    return expr.otherwise(config.MARKER_DEFAULT_COLOR)


def marker_radius(volume) -> Column:
    """2 + volume / 200, capped at 15; NULL volume gives NULL (not the largest marker)."""
    r = F.lit(config.MARKER_RADIUS_BASE) + _c(volume).cast("double") / F.lit(
        config.MARKER_RADIUS_DIVISOR
    )
    return F.when(r > config.MARKER_RADIUS_CAP, F.lit(config.MARKER_RADIUS_CAP)).otherwise(r)


def html_escape(text) -> Column:
    """Escape &, <, >, double and single quotes for safe inclusion in HTML."""
    t = _c(text)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        t = F.replace(t, F.lit(raw), F.lit(entity))
    return t


def or_na(text) -> Column:
    """The text, or 'n/a' when NULL."""
    return F.coalesce(_c(text), F.lit("n/a"))


def speed_text(value) -> Column:
    """A speed written with exactly one decimal (52.5, 40.0)."""
    return _c(value).try_cast("decimal(38,1)").cast("string")


def marker_tooltip(region, speed) -> Column:
    """'<region>: <speed> km/h' as plain text, with NULL shown as n/a."""
    return F.concat(or_na(_c(region)), F.lit(": "), or_na(speed_text(speed)), F.lit(" km/h"))


def marker_popup(region, status, speed, volume, condition, temperature, cause) -> Column:
    """An HTML block naming region, status, speed, volume, road condition with temperature, cause."""
    volume_text = _c(volume).cast("string")
    temp_text = _c(temperature).cast("string")
    parts = [
        F.lit("<b>Region:</b> "), or_na(html_escape(region)), F.lit("<br>"),
        F.lit("<b>Status:</b> "), or_na(html_escape(status)), F.lit("<br>"),
        F.lit("<b>Speed:</b> "), or_na(speed_text(speed)), F.lit(" km/h<br>"),
        F.lit("<b>Volume:</b> "), or_na(volume_text), F.lit(" cars<br>"),
        F.lit("<hr><b>Condition:</b> "), or_na(html_escape(condition)),
        F.lit(" ("), or_na(temp_text), F.lit(" &deg;C)<br>"),
        F.lit("<b>Reason:</b> "), or_na(html_escape(cause)),
    ]
    return F.concat(*parts)
