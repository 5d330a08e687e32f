"""Data-quality checks of the landed feeds: what parsing drops, repeats, lateness and gaps.

These make visible what the reporting jobs silently drop or double-count, so that feed problems
can be fixed at the source. All are aggregations or filters over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.config import FINLAND_BOX, BoundingBox
from roadlens.functions import payloads
from roadlens.functions.geo import in_box
from roadlens.functions.times import hour_floor, parse_instant, seconds_between, utc_date
from roadlens.operators.dimensions import station_candidates
from roadlens.operators.extent import greatest_distance
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize
from roadlens.operators.parse import parse_weather, station_features
from roadlens.operators.traffic import is_selected, is_speed, is_volume
from roadlens.operators.weather import USABLE_VALUES, time_literal

READING_COLUMNS = [
    "ingest_timestamp", "station_id", "sensor_id", "sensor_name", "sensor_value", "unit", "measured_time",
]
MEASUREMENT_KEY = ["station_id", "sensor_name", "measured_time"]
# When readings are sorted or grouped, each takes up to 400 bytes of a task's memory.
READINGS_PER_TASK = 1_000_000


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _all_not_null(cols) -> F.Column:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


# --- readings -----------------------------------------------------------------------------


def dealt_by(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Readings shuffled by ``columns``, into more tasks than usual when these would get too many rows."""
    tasks = readings.count() // READINGS_PER_TASK + 1
    usual = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return readings.repartition(tasks, *columns) if tasks > usual else readings.repartition(*columns)


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Measurements (station, sensor name, time) that arrive in two or more rows.

    Rows are shuffled once, by measurement. Distinct values and batches are then counted by their
    ranks, for which only rows of repeated measurements are sorted a second time.
    """
    keyed = readings.filter(_all_not_null(MEASUREMENT_KEY)).select(*MEASUREMENT_KEY, "sensor_value", "ingest_timestamp")
    keyed = dealt_by(keyed, MEASUREMENT_KEY)
    measurement = Window.partitionBy(*MEASUREMENT_KEY)
    by_value, by_batch = measurement.orderBy("sensor_value"), measurement.orderBy("ingest_timestamp")
    ranked = keyed.select(
        "*",
        F.dense_rank().over(by_value).alias("_value"),
        (F.lag(F.lit(True)).over(by_value).isNotNull() | F.lead(F.lit(True)).over(by_value).isNotNull()).alias("_repeated"),
    )
    ranked = ranked.filter("_repeated").withColumn("_batch", F.dense_rank().over(by_batch))

    def distinct(rank: str, column: str) -> F.Column:
        # NULL has a rank of its own but is no value.
        return (F.max(rank) - F.max(F.col(column).isNull().cast("int"))).cast("bigint")

    return ranked.groupBy(*MEASUREMENT_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        distinct("_value", "sensor_value").alias("distinct_values"),
        distinct("_batch", "ingest_timestamp").alias("batches"),
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """One row per measurement (station, sensor name, time): the earliest landed copy.

    Among copies landed at the same time the smallest value (NULL last), then the smallest
    sensor id (NULL last) wins. Rows lacking any of the three key fields pass through unchanged:
    each gets a group of its own. A grouping with partial aggregation: a busy station's copies
    combine inside each task.
    """
    order = F.struct(
        F.unix_micros("ingest_timestamp").alias("_t"),
        F.col("sensor_value").isNull().alias("_vn"),
        F.col("sensor_value").alias("_v"),
        F.col("sensor_id").isNull().alias("_in"),
        F.col("sensor_id").alias("_i"),
        F.col("ingest_timestamp"),
        F.col("unit"),
    )
    own_group = F.when(~_all_not_null(MEASUREMENT_KEY), F.monotonically_increasing_id())
    best = readings.withColumn("_own", own_group).groupBy(*MEASUREMENT_KEY, "_own").agg(F.min(order).alias("_b"))
    return best.select(
        F.col("_b.ingest_timestamp").alias("ingest_timestamp"),
        "station_id",
        F.col("_b._i").alias("sensor_id"),
        "sensor_name",
        F.col("_b._v").alias("sensor_value"),
        F.col("_b.unit").alias("unit"),
        "measured_time",
    )


def reading_quality_profile(readings: DataFrame) -> DataFrame:
    """Per station: rows, missing values, times and names, repeated rows, first and last time.

    Few rows repeat, so they are shuffled before they are grouped: a task that reads a well
    compressed file would otherwise hold nearly all its rows in memory to combine a few.
    """
    per_row = dealt_by(readings, READING_COLUMNS).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("station_id").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("sensor_value").isNull(), F.col("_n")).otherwise(0)).alias("null_values"),
        F.sum(F.when(F.col("measured_time").isNull(), F.col("_n")).otherwise(0)).alias("null_times"),
        F.sum(F.when(F.col("sensor_name").isNull(), F.col("_n")).otherwise(0)).alias("null_names"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min("measured_time").alias("first_measured"),
        F.max("measured_time").alias("last_measured"),
    ).select(
        "station_id",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("null_values").cast("bigint").alias("null_values"),
        F.col("null_times").cast("bigint").alias("null_times"),
        F.col("null_names").cast("bigint").alias("null_names"),
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        "first_measured",
        "last_measured",
    )


def late_readings(readings: DataFrame, lag_hours: float = 2.0) -> DataFrame:
    """Readings landed more than ``lag_hours`` after they were measured, with the lag in seconds."""
    lag_micros = F.unix_micros("ingest_timestamp") - F.unix_micros("measured_time")
    return readings.filter(
        F.col("measured_time").isNotNull() & (lag_micros > F.lit(int(lag_hours * 3600 * 1_000_000)))
    ).select(*READING_COLUMNS, seconds_between("ingest_timestamp", "measured_time").alias("lag_seconds"))


def sensor_name_catalog(readings: DataFrame) -> DataFrame:
    """Distinct (sensor name, unit) with row and station counts and how the jobs treat them."""
    named = readings.filter(F.col("sensor_name").isNotNull())
    agg = named.groupBy("sensor_name", "unit").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("station_id").alias("stations")
    )
    return agg.select(
        "sensor_name",
        "unit",
        "rows",
        "stations",
        is_selected("sensor_name").alias("selected"),
        is_speed("sensor_name").alias("is_speed"),
        is_volume("sensor_name").alias("is_volume"),
    )


def readings_without_station(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations that send readings but have no usable position (their readings drop)."""
    ids = readings.filter(F.col("station_id").isNotNull())
    unknown = ids.join(broadcast_if_small(stations.select("station_id")), "station_id", "left_anti")
    return unknown.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(is_selected("sensor_name")).alias("selected_rows"),
        F.min("measured_time").alias("first_measured"),
        F.max("measured_time").alias("last_measured"),
    )


def split_time_groups(metrics: DataFrame) -> DataFrame:
    """Station-time groups carrying only speed or only volume, with the gap to the other metric.

    ``gap_seconds`` is the distance to the nearest time of the same station that has the other
    metric (NULL when there is none, or when the station or time is NULL). The lookup never puts
    a whole station into one task: windows run per (station, hour), and a row whose hour has no
    such time takes the nearest one from running maxima and minima over a one-row-per-hour
    summary of the station.
    """
    has_speed = F.col("avg_speed_kmh").isNotNull()
    has_volume = F.col("total_volume_cars").isNotNull()
    kind = F.when(has_speed & ~has_volume, "speed_only").when(~has_speed & has_volume, "volume_only")
    keyed = metrics.select(
        "measured_time", "station_id", "avg_speed_kmh", "total_volume_cars",
        F.floor(F.unix_seconds("measured_time") / 3600).alias("_b"),
        F.when(has_speed, F.unix_micros("measured_time")).alias("_st"),
        F.when(has_volume, F.unix_micros("measured_time")).alias("_vt"),
    )
    hours = keyed.filter(F.col("station_id").isNotNull() & F.col("_b").isNotNull()).groupBy("station_id", "_b").agg(
        F.min("_st").alias("_st_min"), F.max("_st").alias("_st_max"),
        F.min("_vt").alias("_vt_min"), F.max("_vt").alias("_vt_max"),
    )
    by_hour = Window.partitionBy("station_id").orderBy("_b")
    before = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    after = by_hour.rowsBetween(1, Window.unboundedFollowing)
    carry = hours.select(
        "station_id", "_b",
        F.max("_st_max").over(before).alias("_sp0"), F.min("_st_min").over(after).alias("_sn0"),
        F.max("_vt_max").over(before).alias("_vp0"), F.min("_vt_min").over(after).alias("_vn0"),
    )
    in_hour = Window.partitionBy("station_id", "_b").orderBy("measured_time")
    up = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    on = in_hour.rowsBetween(0, Window.unboundedFollowing)
    rows = keyed.select(
        "*", kind.alias("kind"),
        F.max("_st").over(up).alias("_sp1"), F.min("_st").over(on).alias("_sn1"),
        F.max("_vt").over(up).alias("_vp1"), F.min("_vt").over(on).alias("_vn1"),
    ).filter(F.col("kind").isNotNull())
    t = F.unix_micros("measured_time")

    def gap(prev_in, prev_carry, next_in, next_carry):
        prev = F.coalesce(F.col(prev_in), F.col(prev_carry))
        nxt = F.coalesce(F.col(next_in), F.col(next_carry))
        return (F.least(t - prev, nxt - t) / F.lit(1_000_000)).cast("bigint")

    gap_seconds = F.when(
        F.col("kind") == "speed_only", gap("_vp1", "_vp0", "_vn1", "_vn0")
    ).otherwise(gap("_sp1", "_sp0", "_sn1", "_sn0"))
    return rows.join(carry, ["station_id", "_b"], "left").select(
        "measured_time", "station_id", "kind", "avg_speed_kmh", "total_volume_cars",
        F.when(F.col("station_id").isNotNull(), gap_seconds).alias("gap_seconds"),
    )


# --- traffic payloads -----------------------------------------------------------------------


def traffic_payload_stats(fetches: DataFrame) -> DataFrame:
    """Per landed traffic row: validity, station count, readings and their NULL values and times.

    One pass over the payload per row: the sensor arrays are summarised with higher-order
    functions inside the row, so nothing is exploded or shuffled.
    """
    parsed = payloads.parse_json("raw_payload", payloads.TRAFFIC_PAYLOAD)
    stations = parsed["stations"]
    sensors = F.flatten(
        F.transform(F.coalesce(stations, F.array()), lambda s: F.coalesce(s["sensorValues"], F.array()))
    )
    times = F.transform(sensors, lambda v: parse_instant(v["measuredTime"]))
    return fetches.select(
        "ingest_id",
        "ingest_timestamp",
        F.coalesce(F.octet_length("raw_payload"), F.lit(0)).cast("bigint").alias("payload_bytes"),
        payloads.is_valid_json("raw_payload").alias("valid_json"),
        F.coalesce(F.size(stations), F.lit(0)).alias("_stations"),
        F.size(sensors).cast("bigint").alias("readings"),
        F.size(F.filter(sensors, lambda v: v["value"].isNull())).cast("bigint").alias("null_values"),
        F.size(F.filter(times, lambda t: t.isNull())).cast("bigint").alias("bad_times"),
        F.size(
            F.array_distinct(
                F.transform(F.filter(times, lambda t: t.isNotNull()), lambda t: hour_floor(t))
            )
        ).cast("bigint").alias("distinct_hours"),
    ).withColumn("_stations", F.greatest(F.col("_stations"), F.lit(0)).cast("bigint"))


def traffic_parse_failures(fetches: DataFrame) -> DataFrame:
    """Landed traffic rows that are unparseable, give no readings, or give unusable readings."""
    st = traffic_payload_stats(fetches)
    status = (
        F.when(~F.col("valid_json"), "unparseable")
        .when(F.col("readings") == 0, "no_readings")
        .when((F.col("null_values") > 0) | (F.col("bad_times") > 0), "partial")
        .otherwise("ok")
    )
    return st.select(
        "ingest_id", "ingest_timestamp", status.alias("status"), "readings", "null_values", "bad_times"
    ).filter(F.col("status") != "ok")


def traffic_payload_profile(fetches: DataFrame) -> DataFrame:
    """Size of every landed traffic payload in bytes, stations, readings and distinct hours."""
    st = traffic_payload_stats(fetches)
    return st.select(
        "ingest_id", "ingest_timestamp", "payload_bytes", F.col("_stations").alias("stations"),
        "readings", "distinct_hours",
    )


# --- weather payloads -----------------------------------------------------------------------

_WEATHER_PARSED = ["forecast_time", "temperature_c", "wind_speed_kmh", "snowfall_cm", "rain_mm", "weather_code"]


def weather_parse_failures(fetches: DataFrame) -> DataFrame:
    """Landed weather rows without usable current weather: unparseable, no current, or partial."""
    current = payloads.json_member("raw_payload", "current")
    current_is_object = payloads.is_json_object(current)
    parsed = parse_weather(fetches.withColumn("_valid", payloads.is_valid_json("raw_payload")).withColumn(
        "_has_current", F.coalesce(current_is_object, F.lit(False))
    ), "ingest_id", "_valid", "_has_current")
    any_null = None
    for c in _WEATHER_PARSED:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    status = (
        F.when(~F.col("_valid"), "unparseable")
        .when(~F.col("_has_current"), "no_current")
        .when(any_null, "partial")
        .otherwise("ok")
    )
    return parsed.select("ingest_id", "city_name", "ingest_timestamp", status.alias("status")).filter(
        F.col("status") != "ok"
    )


def weather_batch_completeness(fetches: DataFrame, locations: DataFrame) -> DataFrame:
    """Per weather batch: rows, locations present and missing, unknown names, repeats, unparsed."""
    parsed = parse_weather(fetches)
    unparsed = None
    for c in ["temperature_c", "wind_speed_kmh", "snowfall_cm", "rain_mm", "weather_code"]:
        unparsed = F.col(c).isNull() if unparsed is None else unparsed & F.col(c).isNull()
    per_name = parsed.groupBy("ingest_timestamp", "city_name").agg(
        F.count(F.lit(1)).alias("_n"), _count_if(unparsed).alias("_u")
    )
    loc_names = locations.select(F.col("city_name").alias("_loc"), F.lit(True).alias("_known"))
    n_loc = loc_names.count()
    marked = per_name.join(
        broadcast_if_small(loc_names, known_rows=n_loc), per_name["city_name"] == F.col("_loc"), "left"
    )
    known = F.coalesce(F.col("_known"), F.lit(False))
    per_batch = marked.groupBy("ingest_timestamp").agg(
        F.sum("_n").alias("rows"),
        _count_if(known).alias("located"),
        _count_if(~known).alias("unknown_names"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum("_u").alias("unparsed"),
    )
    return per_batch.select(
        "ingest_timestamp",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("located").cast("bigint").alias("located"),
        (F.lit(n_loc) - F.col("located")).cast("bigint").alias("missing"),
        F.col("unknown_names").cast("bigint").alias("unknown_names"),
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"),
        F.col("unparsed").cast("bigint").alias("unparsed"),
    )


def unmatched_weather_cities(fetches: DataFrame, locations: DataFrame) -> DataFrame:
    """Weather names that match no location, and locations that never receive weather."""
    per_name = fetches.groupBy("city_name").agg(F.count(F.lit(1)).alias("rows"))
    names = locations.select("city_name")
    small = broadcast_if_small(names)
    fetched_not_located = per_name.join(small, "city_name", "left_anti").select(
        "city_name", F.lit("fetched_not_located").alias("side"), "rows"
    )
    never = names.join(per_name.select("city_name"), "city_name", "left_anti").select(
        "city_name", F.lit("located_never_fetched").alias("side"), F.lit(0).cast("bigint").alias("rows")
    )
    return fetched_not_located.unionByName(never)


def weather_dimension_conflicts(points: DataFrame) -> DataFrame:
    """Problems in the hand-typed location list: repeated names, shared points, missing coordinates."""
    has_point = F.col("w_lat").isNotNull() & F.col("w_lon").isNotNull()
    repeated = (
        points.filter(F.col("city_name").isNotNull())
        .groupBy("city_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.when(has_point, F.struct("w_lat", "w_lon"))).alias("positions"),
        )
        .filter(F.col("rows") >= 2)
        .select(F.lit("repeated_name").alias("problem"), "city_name", "rows", "positions")
    )
    shared = (
        points.filter(has_point & F.col("city_name").isNotNull())
        .groupBy("w_lat", "w_lon")
        .agg(F.count_distinct("city_name").alias("rows"), F.min("city_name").alias("city_name"))
        .filter(F.col("rows") >= 2)
        .select(
            F.lit("shared_point").alias("problem"), "city_name", "rows", F.lit(1).cast("bigint").alias("positions")
        )
    )
    missing = points.filter(~has_point).select(
        F.lit("missing_coordinate").alias("problem"),
        "city_name",
        F.lit(1).cast("bigint").alias("rows"),
        F.lit(0).cast("bigint").alias("positions"),
    )
    return repeated.unionByName(shared).unionByName(missing)


def weather_history_by_city(fetches: DataFrame) -> DataFrame:
    """Daily weather per location from all batches; rows sharing an ingest_id count once."""
    # Rows sharing an ingest_id are copies: parse first, so the shuffle carries typed values only.
    parsed = parse_weather(fetches, "ingest_id").dropDuplicates(["ingest_id"])
    return parsed.groupBy("city_name", utc_date("ingest_timestamp").alias("day")).agg(
        F.countDistinct("ingest_timestamp").alias("batches"),
        F.min("temperature_c").alias("min_temp"),
        F.max("temperature_c").alias("max_temp"),
        F.avg("temperature_c").alias("mean_temp"),
        F.sum("snowfall_cm").alias("snow_total"),
        F.max("wind_speed_kmh").alias("max_wind"),
    )


def weather_staleness(fetches: DataFrame, locations: DataFrame, newest_batch) -> DataFrame:
    """Per location: the newest usable weather time, whether it is in the newest batch, and its age."""
    parsed = parse_weather(fetches)
    usable = None
    for c in USABLE_VALUES:
        usable = F.col(c).isNotNull() if usable is None else usable | F.col(c).isNotNull()
    newest = time_literal(newest_batch)
    per_city = parsed.groupBy("city_name").agg(
        F.max(F.when(usable, F.col("ingest_timestamp"))).alias("last_usable"),
        F.max(F.col("ingest_timestamp") == newest).alias("in_newest"),
    )
    joined = locations.select("city_name").join(broadcast_if_small(per_city), "city_name", "left")
    minutes = (F.unix_micros(newest) - F.unix_micros("last_usable")) / F.lit(60_000_000)
    return joined.select(
        "city_name",
        newest.alias("newest_batch"),
        "last_usable",
        F.coalesce(F.col("in_newest"), F.lit(False)).alias("in_newest"),
        minutes.cast("bigint").alias("stale_minutes"),
    )


def stations_without_weather(nearest: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Stations whose nearest location has no usable weather in the newest batch."""
    usable = None
    for c in USABLE_VALUES:
        usable = F.col(c).isNotNull() if usable is None else usable | F.col(c).isNotNull()
    snap = snapshot.select("city_name", F.lit(True).alias("_present"), (~usable).alias("_empty"))
    joined = nearest.join(broadcast_if_small(snap), "city_name", "left")
    reason = F.when(F.col("_present").isNull(), "missing_from_batch").when(F.col("_empty"), "weather_unparsed")
    return joined.select("station_id", "city_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


# --- stations -------------------------------------------------------------------------------


def rejected_stations(fetches: DataFrame, box: BoundingBox = FINLAND_BOX) -> DataFrame:
    """What the station parse throws away, with a reason, one row per dropped feature."""
    features = payloads.parse_json("raw_payload", payloads.STATION_PAYLOAD)["features"]
    unparseable = fetches.filter(features.isNull()).select(
        "ingest_id",
        "ingest_timestamp",
        F.lit(None).cast("bigint").alias("station_id"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit("unparseable_payload").alias("reason"),
    )
    feats = station_features(fetches, "ingest_id", "ingest_timestamp")
    no_coords = F.col("longitude").isNull() | F.col("latitude").isNull()
    reason = F.when(no_coords, "no_coordinates").when(
        ~in_box("latitude", "longitude", box), "outside_box"
    )
    dropped = feats.select(
        "ingest_id", "ingest_timestamp", "station_id", "longitude", "latitude", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())
    return unparseable.unionByName(dropped)


def station_coordinate_changes(positions: DataFrame) -> DataFrame:
    """Stations reported at two or more distinct positions across fetches.

    ``max_shift`` is the largest planar distance between any two positions of a station.
    """
    moved = materialize(positions.select("station_id", "latitude", "longitude", "ingest_timestamp").distinct())
    per_station = moved.groupBy("station_id").agg(
        F.count_distinct(F.struct("latitude", "longitude")).alias("positions"),
        F.countDistinct("ingest_timestamp").alias("fetches"),
        F.min("ingest_timestamp").alias("first_seen"),
        F.max("ingest_timestamp").alias("last_seen"),
    ).filter(F.col("positions") >= 2)
    shifts = greatest_distance(moved, "station_id", "latitude", "longitude")
    return per_station.join(shifts, "station_id").select(
        "station_id", "positions", "fetches", F.col("distance").alias("max_shift"), "first_seen", "last_seen"
    )


def station_feed_diff(positions: DataFrame, fetch_times: DataFrame) -> DataFrame:
    """Stations added, removed or moved between each fetch and the one just before it.

    ``fetch_times`` holds every distinct fetch time (including fetches with no usable station);
    each fetch is paired with its predecessor by a window over that small table.
    """
    w = Window.orderBy("fetch_time")
    order = fetch_times.select(F.col("ingest_timestamp").alias("fetch_time")).distinct()
    pairs = order.select("fetch_time", F.lag("fetch_time").over(w).alias("prev_time")).filter(
        F.col("prev_time").isNotNull()
    )
    pos = positions.groupBy("ingest_timestamp", "station_id").agg(
        F.min(F.struct("latitude", "longitude")).alias("pos")
    )
    pairs_b = broadcast_if_small(pairs)
    later = pos.join(pairs_b, pos["ingest_timestamp"] == pairs_b["fetch_time"]).select(
        "fetch_time", "prev_time", "station_id", F.col("pos").alias("new_pos")
    )
    pairs_c = broadcast_if_small(pairs)
    earlier = pos.join(pairs_c, pos["ingest_timestamp"] == pairs_c["prev_time"]).select(
        "fetch_time", "prev_time", "station_id", F.col("pos").alias("old_pos")
    )
    both = later.join(earlier, ["fetch_time", "prev_time", "station_id"], "full_outer")
    change = (
        F.when(F.col("old_pos").isNull(), "added")
        .when(F.col("new_pos").isNull(), "removed")
        .when(F.col("old_pos") != F.col("new_pos"), "moved")
    )
    return both.select("fetch_time", "station_id", change.alias("change")).filter(F.col("change").isNotNull())


# --- responses ------------------------------------------------------------------------------


def landing_rule(feed, status) -> F.Column:
    """True when a captured response would be landed: weather needs 200, other feeds < 400."""
    f = F.col(feed) if isinstance(feed, str) else feed
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.when(f == "weather", s == 200).otherwise(s < 400), F.lit(False))


def successful_responses(responses: DataFrame) -> DataFrame:
    """Captured responses that the landing rules keep."""
    return responses.filter(landing_rule("feed", "status_code")).select(
        "response_id", "run_id", "feed", "city_name", "status_code"
    )


def feed_run_health(responses: DataFrame) -> DataFrame:
    """Per feed run: requests, landed, throttled, server and client errors, no answer, latency."""
    s = F.col("status_code")
    elapsed_micros = F.unix_micros("received_at") - F.unix_micros("run_started_at")
    latency = F.when(F.col("received_at").isNotNull(), elapsed_micros / F.lit(1000))
    agg = responses.groupBy("run_id").agg(
        F.min("feed").alias("feed"),
        F.min("run_started_at").alias("run_started_at"),
        F.count(F.lit(1)).alias("requests"),
        _count_if(landing_rule("feed", "status_code")).alias("landed"),
        _count_if(s == 429).alias("throttled"),
        _count_if(s.between(500, 599)).alias("server_errors"),
        _count_if(s.between(400, 499) & (s != 429)).alias("client_errors"),
        _count_if(s.isNull()).alias("no_response"),
        F.max(latency).alias("_lat"),
    )
    return agg.select(
        "run_id", "feed", "run_started_at", "requests", "landed", "throttled", "server_errors",
        "client_errors", "no_response", F.col("_lat").cast("bigint").alias("max_latency_ms"),
        (F.col("landed") == 0).alias("all_failed"),
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table (repeats and NULL rows counted)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint").alias("row_count"))



def station_data_availability(metrics: DataFrame) -> DataFrame:
    """Per station and UTC day: reporting hours, and how many carry both speed and volume.

    A station whose hours mostly lack one metric cannot be labelled reliably (speed-only rows
    get no volume cause, volume-only rows are dropped). Rows without station or time are left out.
    """
    timed = metrics.filter(F.col("station_id").isNotNull() & F.col("measured_time").isNotNull())
    per_hour = timed.groupBy("station_id", hour_floor("measured_time").alias("_h")).agg(
        F.max(F.col("avg_speed_kmh").isNotNull() & F.col("total_volume_cars").isNotNull()).alias("_both"),
        F.max(F.col("avg_speed_kmh").isNotNull()).alias("_speed"),
        F.max(F.col("total_volume_cars").isNotNull()).alias("_volume"),
    )
    daily = per_hour.groupBy("station_id", utc_date("_h").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        _count_if(F.col("_both")).alias("complete_hours"),
        _count_if(F.col("_speed") & ~F.col("_volume")).alias("speed_only_hours"),
        _count_if(~F.col("_speed") & F.col("_volume")).alias("volume_only_hours"),
    )
    return daily.withColumn("complete_share", F.col("complete_hours").cast("double") / F.col("hours").cast("double"))


def location_coverage(nearest: DataFrame, locations: DataFrame) -> DataFrame:
    """Per weather location: stations that take its weather, and how far away they are.

    ``nearest`` has one row per station with its ``city_name`` and ``dist_score``. Locations no
    station is nearest to appear with 0 stations. A large ``max_dist`` marks an area that would
    gain from another weather location.
    """
    served = nearest.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("stations"),
        F.avg("dist_score").alias("mean_dist"),
        F.max("dist_score").alias("max_dist"),
    )
    joined = locations.select("city_name").join(broadcast_if_small(served), "city_name", "left")
    return joined.select(
        "city_name",
        F.coalesce(F.col("stations"), F.lit(0).cast("bigint")).alias("stations"),
        "mean_dist",
        "max_dist",
    )
