"""Road congestion analytics on Spark: land traffic, station and weather feeds, flatten them,
match stations to weather locations, aggregate speed and volume, and label every observation
with traffic status, road condition, wind warning and probable cause."""

__version__ = "0.1.0"
