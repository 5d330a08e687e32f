"""Join helpers that ship a dimension to every task only when its size is proven small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.config import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS


# Estimated bytes per value of each type, as Spark's size estimates use them.
_FIXED_SIZES = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
    T.StringType: 20, T.BinaryType: 100,
}


def _type_width(dt: T.DataType) -> int:
    if isinstance(dt, T.StructType):
        return sum(_type_width(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _type_width(dt.elementType)
    if isinstance(dt, T.MapType):
        return _type_width(dt.keyType) + _type_width(dt.valueType)
    if isinstance(dt, T.DecimalType):
        return 8 if dt.precision <= 18 else 16
    return _FIXED_SIZES.get(type(dt), 8)


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the column types."""
    return max(1, _type_width(df.schema))


def _beyond_width(column: Column, dt: T.DataType) -> Column | None:
    """Bytes of a value beyond the estimate for its type; None for types of fixed size."""
    if isinstance(dt, (T.StringType, T.BinaryType)):
        return F.greatest(F.coalesce(F.octet_length(column), F.lit(0)) - _type_width(dt), F.lit(0)).cast("long")
    if isinstance(dt, T.ArrayType):
        more = F.greatest(F.coalesce(F.size(column), F.lit(0)) - 1, F.lit(0)).cast("long") * _type_width(dt.elementType)
        if _beyond_width(F.lit(None), dt.elementType) is None:
            return more
        longer = F.aggregate(column, F.lit(0).cast("long"), lambda total, x: total + _beyond_width(x, dt.elementType))
        return more + F.coalesce(longer, F.lit(0))
    if isinstance(dt, T.MapType):
        sides = ((F.map_keys(column), dt.keyType), (F.map_values(column), dt.valueType))
        return sum((_beyond_width(side, T.ArrayType(of)) for side, of in sides), F.lit(0))
    if isinstance(dt, T.StructType):
        fields = [_beyond_width(column.getField(f.name), f.dataType) for f in dt.fields]
        return sum((f for f in fields if f is not None), F.lit(0)) if any(f is not None for f in fields) else None
    return None


def measured_size(df: DataFrame, known_rows: int | None = None) -> tuple[int, int]:
    """Rows and bytes of ``df``; strings, arrays and maps count with their true lengths.

    Without such columns the rows times the types' widths are enough, and ``known_rows`` saves the
    count.
    """
    beyond = [_beyond_width(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    beyond = [b for b in beyond if b is not None]
    if beyond:
        rows, more = df.agg(F.count("*"), F.sum(sum(beyond, F.lit(0)))).first()
        return rows, rows * row_width(df) + (more or 0)
    rows = known_rows if known_rows is not None else df.count()
    return rows, rows * row_width(df)


def broadcast_if_small(
    dim: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    known_rows: int | None = None,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Mark ``dim`` for broadcast when its measured rows and bytes are small.

    Larger dimensions are left unmarked, so the join shuffles both sides and adaptive
    execution can still pick a broadcast from runtime sizes or split skewed partitions.
    """
    rows, size = measured_size(dim, known_rows)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(dim)
    return dim
