"""The next row in id order, without sorting the table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize

ROWS_PER_BUCKET = 500
QUANTILES = 128
# Ranges grow with the table once there are a million, so that their list stays small.
MOST_PARTS = 8192


def _bucket(key: Column, bounds: list[int], parts: int) -> Column:
    """Quantile interval of ``key``, cut into ``parts`` of equal width."""
    edges = F.array(*[F.lit(b) for b in bounds])
    interval = F.greatest(F.lit(1), F.size(F.filter(edges, lambda b: b <= key)))
    low = F.get(edges, interval - 1).cast("double")
    width = F.coalesce(F.get(edges, interval), F.lit(bounds[-1])).cast("double") - low + 1
    part = F.floor((key - low) * parts / width)
    return interval.cast("long") * parts + F.least(F.greatest(part, F.lit(0)), F.lit(parts - 1))


def with_next_lower(df: DataFrame, key: str) -> DataFrame:
    """Rows in ranges of ``key`` with the row below each: adds ``_bucket``, ``_ghost``.

    Each range also holds, marked as ``_ghost``, the highest row of the next lower range (for the
    lowest range, the highest row of all). A window per ``_bucket`` ordered by ``_ghost`` and then
    by falling ``key`` thus finds every row's successor in its own range. ``key`` must be a unique
    integer.
    """
    rows = df.count()
    if not rows:
        return df.select("*", F.lit(0).cast("long").alias("_bucket"), F.lit(False).alias("_ghost"))
    share = [i / QUANTILES for i in range(QUANTILES + 1)]
    bounds = sorted(set(df.select(F.percentile_approx(key, share, F.lit(10000))).first()[0]))
    parts = min(MOST_PARTS, max(1, -(-rows // (ROWS_PER_BUCKET * len(bounds)))))
    ranged = df.withColumn("_bucket", _bucket(F.col(key), bounds, parts))
    tops = materialize(ranged.groupBy("_bucket").agg(F.max(key).alias("_top")))
    interval = F.floor(F.col("_bucket") / parts)
    # One row per interval; each interval's highest range is followed by the lowest of the next one.
    lowest = [r["low"] for r in tops.groupBy(interval.alias("i")).agg(F.min("_bucket").alias("low")).orderBy("i").collect()]
    beyond = F.create_map(*[F.lit(b).cast("long") for low, above in zip(lowest, [*lowest[1:], lowest[0]]) for b in (low // parts, above)])
    down = Window.partitionBy(interval).orderBy(F.col("_bucket").desc())
    above = tops.select("_top", F.coalesce(F.lag("_bucket").over(down), beyond[interval]).alias("_above"))
    marked = ranged.join(broadcast_if_small(above), F.col(key) == F.col("_top"), "left")
    copies = F.array(
        F.struct(F.col("_bucket").alias("b"), F.lit(False).alias("g")),
        F.struct(F.col("_above").alias("b"), F.lit(True).alias("g")),
    )
    placed = marked.withColumn("_copy", F.explode(F.filter(copies, lambda c: c["b"].isNotNull())))
    return placed.select(*df.columns, F.col("_copy.b").alias("_bucket"), F.col("_copy.g").alias("_ghost"))
