"""Settings shared by the jobs: sensor tokens, label thresholds, the station box and feed tags.

Every operator takes these as keyword parameters; the values here are the defaults the
congestion report is defined with.
"""

from __future__ import annotations

from dataclasses import dataclass

# Sensor-name tokens of the Finnish road-sensor feed: mean speed, vehicle passes, 60-minute window.
SPEED_TOKEN = "KESKINOPEUS"
VOLUME_TOKEN = "OHITUKSET"
WINDOW_TOKEN = "60MIN"


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude box in degrees; edges belong to the box."""

    lat_min: float
    lat_max: float
    lon_min: float
    lon_max: float


# Stations outside this box (mainland Finland) are not used.
FINLAND_BOX = BoundingBox(lat_min=59.0, lat_max=72.0, lon_min=19.0, lon_max=33.0)

# Plausible mean speed, exclusive on both ends (km/h).
SPEED_MIN = 0.0
SPEED_MAX = 150.0

# Label thresholds: speed below CONGESTED_BELOW is congested, up to SLOW_UP_TO inclusive is slow;
# wind above HIGH_WIND_ABOVE (km/h) is high; volume above HIGH_VOLUME_ABOVE (vehicles/h) is high.
CONGESTED_BELOW = 60.0
SLOW_UP_TO = 85.0
HIGH_WIND_ABOVE = 15.0
HIGH_VOLUME_ABOVE = 800.0

# Source-system tags written into the raw tables.
TRAFFIC_TAG = "digitraffic_tms_v1"
STATIONS_TAG = "digitraffic_stations_v1"

# Weather request: forecast endpoint and the query string asking for six current variables,
# wind in km/h and the location's own time zone.
WEATHER_ENDPOINT = "https://api.open-meteo.com/v1/forecast"
WEATHER_CURRENT_VARIABLES = "temperature_2m,precipitation,rain,snowfall,weather_code,wind_speed_10m"
WEATHER_QUERY_SUFFIX = f"&current={WEATHER_CURRENT_VARIABLES}&wind_speed_unit=kmh&timezone=auto"

# Map markers: colours per traffic status, radius = base + volume / divisor, capped.
MARKER_COLORS = {"CONGESTED": "#ff3333", "SLOW": "#ff9933"}
MARKER_DEFAULT_COLOR = "#33cc33"
MARKER_RADIUS_BASE = 2.0
MARKER_RADIUS_DIVISOR = 200.0
MARKER_RADIUS_CAP = 15.0
MARKER_LIMIT = 1000

# Largest dimension that joins ship to every task instead of shuffling the large side: a row
# limit and a limit on the estimated bytes (rows times the schema's default row width).
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Mean earth radius for great-circle distances (km).
EARTH_RADIUS_KM = 6371.0
