"""Partial schemas of the three feed payloads and column helpers for reading them.

Payloads are parsed against the fields the jobs use; other keys are ignored. Parsing is
permissive: text that is not JSON gives NULL, and a field of the wrong JSON type gives NULL
without losing the rest of its record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENSOR_VALUE = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("shortName", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("measuredTime", T.StringType()),
    ]
)

TRAFFIC_STATION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("sensorValues", T.ArrayType(SENSOR_VALUE)),
    ]
)

TRAFFIC_PAYLOAD = T.StructType([T.StructField("stations", T.ArrayType(TRAFFIC_STATION))])

WEATHER_CURRENT = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("wind_speed_10m", T.DoubleType()),
        T.StructField("snowfall", T.DoubleType()),
        T.StructField("rain", T.DoubleType()),
        T.StructField("weather_code", T.LongType()),
    ]
)

WEATHER_PAYLOAD = T.StructType([T.StructField("current", WEATHER_CURRENT)])

# Station features stay JSON text so that odd shapes (strings for numbers, short arrays)
# are read field by field.
STATION_PAYLOAD = T.StructType([T.StructField("features", T.ArrayType(T.StringType()))])

# The payload as a JSON object whose members are kept as raw JSON text.
_OBJECT_OF_TEXT = T.MapType(T.StringType(), T.StringType())


_NUMBER = r"^\s*-?\d+(\.\d+)?([eE][+-]?\d+)?\s*$"


def _one_value(text: Column | str) -> Column:
    """The text if it is exactly one JSON value, else NULL: other text may not follow it."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(F.json_array_length(F.concat(F.lit("["), col, F.lit("]"))) == 1, col)


def parse_json(text: Column | str, schema: T.DataType) -> Column:
    """Permissive typed parse; NULL for text that is not JSON of that shape.

    Strings such as "NaN" are not numbers.
    """
    return F.from_json(_one_value(text), schema, {"allowNonNumericNumbers": "false"})


def is_valid_json(text: Column | str) -> Column:
    """True when the text is valid JSON of any kind (object, array, number, string, null)."""
    return F.get_json_object(_one_value(text), "$").isNotNull()


def is_json_object(text: Column | str) -> Column:
    """True when the text is one valid JSON object."""
    return F.from_json(_one_value(text), _OBJECT_OF_TEXT).isNotNull()


def json_member(text: Column | str, key: str) -> Column:
    """Raw JSON text of a top-level member, NULL when absent or when the text is not JSON."""
    return F.from_json(_one_value(text), _OBJECT_OF_TEXT)[key]


def first_array_element(text: Column | str, key: str) -> Column:
    """JSON text of the first element of the top-level array ``key``.

    NULL when the text is not valid JSON, the member is missing or not an array, or the array
    is empty.
    """
    arr = F.from_json(_one_value(text), T.StructType([T.StructField(key, T.ArrayType(T.StringType()))]))[key]
    return F.when(F.size(arr) > 0, F.element_at(arr, 1))


def _plain_number(text: Column | str, path: str) -> Column:
    """The text of a member that is written as a JSON number, quoted or not."""
    raw = F.get_json_object(text, path)
    return F.when(raw.rlike(_NUMBER), raw)


def json_number(text: Column | str, path: str) -> Column:
    """A JSON number at ``path``; a JSON string holding a number counts as that number."""
    return _plain_number(text, path).try_cast("double")


def json_integer(text: Column | str, path: str) -> Column:
    """A whole JSON number (or numeric string) at ``path`` as bigint; NULL otherwise."""
    raw = _plain_number(text, path)
    as_long = raw.try_cast("bigint")
    as_double = raw.try_cast("double")
    whole = F.when(
        as_double.isNotNull() & (F.floor(as_double) == as_double), as_double.try_cast("bigint")
    )
    return F.coalesce(as_long, whole)
