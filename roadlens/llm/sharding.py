"""Even shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring; a row hashes to a place on the ring and goes to the next
point clockwise. A shard takes rows only up to its capacity; rows that find it full walk on
clockwise to the next shard with room. Balance is therefore guaranteed, while a changed shard
count moves only the rows of the changed arcs and of the overflow.

The ring is cut into a fixed number of slots. One narrow aggregation counts the rows of each slot,
the walk is planned on those counts (a bounded list, whatever the data size), and each row finds
its shard from its rank within its slot. No text is shuffled and no key can become hot, because
the ring position comes from the row id.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RING_SLOTS = 16384


def ring_points(shards: int, virtual_nodes: int, slots: int = RING_SLOTS) -> list[tuple[int, int]]:
    """Sorted (slot, shard) points; a shard's points do not depend on the other shards."""
    return sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}:{node}".encode(), digest_size=8).digest()) % slots, shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Rows each shard may hold; without slack the capacities add up to exactly ``rows``."""
    if slack > 0:
        return [int(-(-rows * (1 + slack) // shards))] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def plan_walk(
    counts: dict[int, int], points: list[tuple[int, int]], room: list[int]
) -> list[tuple[int, int, int, int, int]]:
    """Segments (ring slot, first rank, end rank, shard, first place in the shard).

    Slots are served in ring order. ``skip`` leads from a point to the next one whose shard still
    has room, so that full stretches of the ring are passed once, not by every slot.
    """
    filled, room = [0] * len(room), list(room)
    skip = list(range(len(points)))

    def with_room(at: int) -> int:
        path = []
        while room[points[at][1]] == 0:
            path.append(at)
            at = skip[at] if skip[at] != at else (at + 1) % len(points)
        for passed in path:
            skip[passed] = at
        return at

    places = [slot for slot, _ in points]
    segments = []
    for slot, count in sorted(counts.items()):
        rank, at = 0, bisect_left(places, slot) % len(points)
        while rank < count:
            at = with_room(at)
            shard = points[at][1]
            taken = min(count - rank, room[shard])
            segments.append((slot, rank, rank + taken, shard, filled[shard]))
            filled[shard] += taken
            room[shard] -= taken
            rank += taken
    return segments


def _segment_table(spark: SparkSession, segments: list[tuple[int, int, int, int, int]]) -> DataFrame:
    names = ["_slot", "_from", "_to", "_shard", "_place"]
    columns = zip(*segments) if segments else [[] for _ in names]
    lists = [F.split(F.lit(",".join(map(str, values))), ",").alias(name) for name, values in zip(names, columns)]
    table = spark.range(1).select(F.explode(F.arrays_zip(*lists)).alias("s"))
    return table.select([F.try_to_number(f"s.{n}", F.lit("9" * 18)).cast("long").alias(n) for n in names])


def shard_rows(
    df: DataFrame, key: str, shards: int, virtual_nodes: int = 100, slack: float = 0.0
) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    ``slack`` is the share by which a shard may exceed the mean; 0 makes row counts differ by one
    at most. Rows with a NULL or repeated key are rows like any other; an empty table gives an
    empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    at = F.pmod(F.xxhash64(F.col(key)), F.lit(RING_SLOTS))
    counts = {r["s"]: r["count"] for r in df.groupBy(at.alias("s")).count().collect()}
    points = ring_points(shards, virtual_nodes)
    segments = plan_walk(counts, points, capacities(sum(counts.values()), shards, slack))
    # At most one segment per ring slot and one more per shard that fills up.
    table = F.broadcast(_segment_table(df.sparkSession, segments))
    rest = [c for c in df.columns if c not in ("shard", "slot")]
    order = Window.partitionBy("_at").orderBy(F.xxhash64(F.lit(1), F.col(key)), F.col(key))
    ranked = df.select(*rest, at.alias("_at")).withColumn("_rank", F.row_number().over(order) - 1)
    within = (F.col("_at") == F.col("_slot")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return ranked.join(table, within).select(
        *rest,
        F.col("_shard").cast("int").alias("shard"),
        (F.col("_place") + F.col("_rank") - F.col("_from")).alias("slot"),
    )


def text_size(text: Column) -> Column:
    """Bytes a text takes in a shard: its UTF-8 bytes (none for NULL) plus eight for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def text_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))
