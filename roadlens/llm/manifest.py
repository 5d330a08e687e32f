"""Merkle manifest of a table: one root digest that vouches for every row.

Rows are leaves of one tree per group (for documents, per language); the groups' roots are leaves
of a last tree. A node is the SHA-256 of its two children, written as hex text; the last node of an
odd level is hashed alone. Whoever knows the root can check a row from the digests beside its way
up, without the table.

Nodes are stored in blocks: aligned subtrees of up to 1,024 leaves, each an array of digests in van
Emde Boas order. Cutting a subtree at half its height, over and over, puts nodes that are close in
the tree close in the array, whatever the size of a cache line or page. The roots of blocks are the
leaves of the next level of blocks, until one block is left.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize

BLOCK_LEVELS = 10
BLOCK = 1 << BLOCK_LEVELS
STEPS = ArrayType(StructType([StructField("before", StringType()), StructField("after", StringType())]))


def row_digest(*values: Column) -> Column:
    """SHA-256 of values in order: byte count, colon and text of each, or ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def parent(children: list[bytes]) -> bytes:
    """Digest over the hex text of one or two child digests."""
    return hashlib.sha256(b"".join(children).hex().encode()).digest()


@lru_cache
def layout(levels: int) -> list[np.ndarray]:
    """Places of the nodes of a complete tree in van Emde Boas order, from the root's level down."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    top = levels // 2
    size = (1 << levels - top) - 1
    starts = (1 << top) - 1 + size * np.arange(1 << top)
    return layout(top) + [(starts[:, None] + places).ravel() for places in layout(levels - top)]


def fill_block(leaves: list[bytes], height: int) -> np.ndarray:
    """Digests (node, byte) of the subtree over ``leaves``; places without a node stay zero."""
    places, level = layout(height + 1), leaves
    nodes = np.zeros(((2 << height) - 1, 32), np.uint8)
    for depth in range(height, -1, -1):
        nodes[places[depth][: len(level)]] = np.frombuffer(b"".join(level), np.uint8).reshape(-1, 32)
        level = [parent(level[i : i + 2]) for i in range(0, len(level), 2)]
    return nodes


def siblings(nodes: np.ndarray, leaves: int, height: int, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hex digests beside the way from each asked leaf to the block's root, one column per level.

    They come as two arrays, of those before and those after the way; "" where there is none.
    """
    places = layout(height + 1)
    before, after = (np.full((len(asked), height), "", object) for _ in range(2))
    for up in range(height):
        beside = asked >> up ^ 1
        found = np.flatnonzero(beside < -(-leaves >> up))
        text = nodes[places[height - up][beside[found]]].tobytes().hex()
        digests = [text[i : i + 64] for i in range(0, len(text), 64)]
        odd = (beside[found] & 1).astype(bool)
        after[found[odd], up] = [d for d, o in zip(digests, odd) if o]
        before[found[~odd], up] = [d for d, o in zip(digests, odd) if not o]
    return before, after


def _block_of(table: pa.Table) -> pa.Table:
    table = table.sort_by("position")
    members = table.column("members")[0].as_py()
    height = BLOCK_LEVELS if members > BLOCK else (members - 1).bit_length()
    nodes = fill_block(table.column("digest").to_pylist(), height)
    row = {name: table.column(name)[:1] for name in ("tree", "block", "members")}
    return pa.table({**row, "leaves": pa.array([table.num_rows]), "root": [nodes[0].tobytes()], "nodes": [nodes.tobytes()]})


def build_blocks(leaves: DataFrame) -> list[DataFrame]:
    """Levels of stored blocks over ``tree``, ``position``, ``members`` (leaves in the tree), ``digest``."""
    levels = []
    while True:
        placed = leaves.withColumn("block", F.expr(f"position div {BLOCK}"))
        schema = "tree long, block long, members long, leaves long, root binary, nodes binary"
        levels.append(materialize(placed.groupBy("tree", "block").applyInArrow(_block_of, schema)))
        unfinished = levels[-1].filter(F.col("members") > BLOCK)
        if unfinished.isEmpty():
            return levels
        members = F.ceil(F.col("members") / BLOCK).alias("members")
        leaves = unfinished.select("tree", F.col("block").alias("position"), members, F.col("root").alias("digest"))


def _climb(blocks: pa.Table, rows: pa.Table) -> pa.Table:
    """Rows of one block with their steps up to the block's root and on to the top."""
    if not rows.num_rows:
        return rows.append_column("steps", pa.array([], to_arrow_type(STEPS)))
    (block,) = blocks.select(["leaves", "nodes", "above"]).to_pylist()
    nodes = np.frombuffer(block["nodes"], np.uint8).reshape(-1, 32)
    height = len(nodes).bit_length() - 1
    asked = rows.column("position").to_numpy() % BLOCK
    sides = []
    for side, way in zip(("before", "after"), siblings(nodes, block["leaves"], height, asked)):
        above = np.array([step[side] for step in block["above"]], object)
        sides.append(pa.array(np.hstack([way, np.tile(above, (len(asked), 1))]).ravel(), pa.string()))
    offsets = np.arange(len(asked) + 1, dtype=np.int32) * (height + len(block["above"]))
    steps = pa.StructArray.from_arrays(sides, names=["before", "after"])
    return rows.append_column("steps", pa.ListArray.from_arrays(offsets, steps))


def steps_to_top(levels: list[DataFrame], rows: DataFrame, onward: DataFrame) -> DataFrame:
    """Add to ``rows`` (with ``tree``, ``position``) their ``steps`` from the leaf to the top.

    ``onward`` has the steps that follow each ``tree``'s root.
    """
    tops = broadcast_if_small(onward.select("tree", F.col("steps").alias("above")))
    higher = None
    for level in range(len(levels) - 1, -1, -1):
        blocks = levels[level].filter(F.col("members") <= BLOCK).join(tops, "tree")
        if higher is not None:
            blocks = blocks.unionByName(levels[level].join(higher, ["tree", "block"]))
        asked = rows if level == 0 else levels[level - 1].filter(F.col("members") > BLOCK).select("tree", F.col("block").alias("position"))
        placed = asked.withColumn("block", F.expr(f"position div {BLOCK}"))
        climbed = blocks.groupBy("tree", "block").cogroup(placed.groupBy("tree", "block")).applyInArrow(
            _climb, StructType([*placed.schema.fields, StructField("steps", STEPS)])
        )
        higher = climbed.select("tree", F.col("position").alias("block"), F.col("steps").alias("above"))
    return climbed.drop("block")


def number_rows(df: DataFrame, order: list[str]) -> DataFrame:
    """The rows with ``at``, their place (from 0) in ``order``, without sorting them in one task."""
    ranged = materialize(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    # One row per partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    here = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    placed = ranged.withColumn("here", here).join(F.broadcast(held), "part")
    return materialize(placed.select(*df.columns, (F.col("before") + F.col("here")).alias("at")))


class Manifest(NamedTuple):
    """``rows`` with their places, ``groups`` with their roots, stored blocks of both, and the root."""

    rows: DataFrame
    groups: DataFrame
    row_blocks: list[DataFrame]
    group_blocks: list[DataFrame]
    root: str


def build_manifest(df: DataFrame, group: str, order: str, digest: str) -> Manifest:
    """Build the trees over hex digests of rows, in ``order`` within each ``group``.

    NULL is a group of its own and comes first, as do rows whose ``order`` is NULL; rows of equal
    ``order`` are taken by digest. An empty table has an empty root.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")
    named = df.select(F.col(group).alias("name"), F.col(order).alias("order"), F.col(digest).alias("digest"), columns)
    rows = number_rows(named, ["name", "order", "digest"])
    # A tree is known by the place of its first row.
    groups = number_rows(rows.groupBy("name").agg(F.min("at").alias("tree"), F.count("*").alias("members")), ["tree"])
    trees = broadcast_if_small(groups.select(F.col("name").alias("own"), "tree", "members"))
    placed = rows.join(trees, F.col("name").eqNullSafe(F.col("own"))).withColumn("position", F.col("at") - F.col("tree"))
    row_blocks = build_blocks(placed.select("tree", "position", "members", F.unhex("digest").alias("digest")))
    roots = reduce(DataFrame.union, [b.filter(F.col("members") <= BLOCK).select("tree", "root") for b in row_blocks])
    groups = materialize(groups.join(roots, "tree").select("name", "tree", F.col("at").alias("position"), "root"))
    members = F.lit(groups.count()).cast("long").alias("members")
    one = F.lit(0).cast("long").alias("tree")
    group_blocks = build_blocks(groups.select(one, "position", members, F.col("root").alias("digest")))
    top = group_blocks[-1].select(F.lower(F.hex("root"))).first()
    return Manifest(placed.select("tree", "position", "row"), groups, row_blocks, group_blocks, top[0] if top else "")


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every row with its group's ``subroot``, the ``root`` and the ``steps`` that lead there.

    A step holds the digest before or after the row's own way, or neither where a node is hashed
    alone; ``fold`` computes the root from a row's digest and its steps. Columns of these names are
    replaced.
    """
    spark = manifest.groups.sparkSession
    asked = manifest.groups.select(F.lit(0).cast("long").alias("tree"), "position", F.col("tree").alias("own"), "root")
    end = spark.createDataFrame([(0, [])], StructType([StructField("tree", LongType()), StructField("steps", STEPS)]))
    tops = materialize(steps_to_top(manifest.group_blocks, asked, end).select(F.col("own").alias("tree"), "root", "steps"))
    proven = steps_to_top(manifest.row_blocks, manifest.rows, tops)
    subroots = broadcast_if_small(tops.select("tree", F.lower(F.hex("root")).alias("subroot")))
    kept = [f"row.`{f.name}`" for f in proven.schema["row"].dataType if f.name not in ("subroot", "root", "steps")]
    return proven.join(subroots, "tree").select(*kept, "subroot", F.lit(manifest.root).alias("root"), "steps")


def fold(digest: Column, steps: Column) -> Column:
    """Root that follows from a leaf's digest and its steps."""
    return F.aggregate(steps, digest, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def steps_digest(steps: Column) -> Column:
    """SHA-256 over the digests of all steps, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)
