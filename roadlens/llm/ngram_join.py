"""Similarity join on word n-grams with an R-tree over count vectors.

Two texts link when the Jaccard similarity of their sets of word shingles reaches a threshold. The
join is exact and works on points: shingles are hashed into groups and a set's point is its count
per group. The summed minima of two points' coordinates bound the overlap of their sets.

1. *Directory.* The groups are split into more blocks than two linked sets can have different
   shingles, so linked points agree exactly in at least one block that is not empty. Points that
   agree in a block share a cell, and the smallest point of a cell leads it.
2. *Trees.* The points led by one leader are packed into boxes (an R-tree). A point searches the
   boxes whose upper corner allows enough overlap, and surviving pairs are verified on the sets.
   Points that are already connected are not compared again.
3. *Components.* The verified links of all trees form connected components.

Equal sets are one point from the start, so groups of copies cost no more than one text each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.shingles import U64, mix, shingle_sets
from roadlens.operators.components import component_roots
from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize

COORDINATES = 128
LEAF = 16
GROUP_SHINGLES = 2_000_000


@cache
def size_edges(ratio: float = 1.5) -> np.ndarray:
    """Lower edges of the size classes; linked sets lie in the same or in adjacent classes."""
    edges = [1]
    while edges[-1] < 2**40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * ratio)))
    return np.array(edges)


@cache
def blocks_of(size_class: int, percent: int) -> tuple[int, int]:
    """Blocks for pairs whose smaller set is in a class, and how many of them may be empty.

    Linked sets, the smaller with n shingles, differ in at most n * (100 - percent) / percent. The
    spare blocks allow for those that stay empty by chance, with a margin of one deviation.
    """
    low, high = int(size_edges()[size_class]), int(size_edges()[size_class + 1]) - 1
    most = high * (100 - percent) // percent
    blocks = most + 1
    while most and blocks < 2 * low + 8:
        empty = blocks * exp(-low / blocks)
        if most + 1 + empty + sqrt(empty) <= blocks:
            break
        blocks += max(1, blocks // 200)
    return blocks, blocks - most - 1


def cells_of(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Directory cells of a set and the size class each cell belongs to.

    A set also takes cells of the class below when it can link with a set there. Should too many
    blocks be empty, another division into blocks follows; two sets share all divisions up to the
    first in which one of them has enough filled blocks.
    """
    size = len(shingles)
    own = int(np.searchsorted(size_edges(), size, "right")) - 1
    reaches_below = own > 0 and size * percent <= 100 * (int(size_edges()[own]) - 1)
    keys, classes = [], []
    for size_class in (own, own - 1) if reaches_below else (own,):
        blocks, spare = blocks_of(size_class, percent)
        division, empty = 0, blocks
        while empty > spare:
            group = mix(shingles, 100 + division)
            block = ((group >> U64(32)) % U64(blocks)).astype(np.int64)
            order = np.argsort(block, kind="stable")
            first = np.flatnonzero(np.diff(block[order], prepend=-1))
            counts = np.add.reduceat(mix(group, 1)[order], first)
            place = block[order][first].astype(np.uint64) + U64((size_class * 1024 + division) << 32)
            keys.append(mix(counts + mix(place, 2)))
            empty = blocks - len(first)
            division += 1
        classes.append(np.full(sum(map(len, keys)) - sum(map(len, classes)), size_class))
    return np.concatenate(keys), np.concatenate(classes)


def _points(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Set size and key per text; the first text of each set in a task also carries its cells."""
    seen = set()
    for batch in batches:
        sizes, set_keys, cells, classes = [], [], [], []
        for shingles in shingle_sets(batch.column("text"), words):
            key = (int(mix(shingles, 5).sum()), int(mix(shingles, 6).sum()), len(shingles))
            fresh = len(shingles) > 0 and key not in seen
            seen.add(key)
            own_cells, own_classes = cells_of(shingles, percent) if fresh else (np.empty(0, np.uint64),) * 2
            sizes.append(len(shingles))
            set_keys.append(b"".join(part.to_bytes(8) for part in key))
            cells.append(own_cells.astype(np.int64))
            classes.append(own_classes.astype(np.int8))
        ends = np.cumsum([0, *map(len, cells)])
        flat = [np.concatenate([*x, np.empty(0, t)]).astype(t) for x, t in ((cells, np.int64), (classes, np.int8))]
        yield pa.record_batch(
            {
                "id": batch.column("id"),
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(set_keys, pa.binary()),
                "cells": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[0])),
                "classes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat[1])),
            }
        )


class BoxTree:
    """Points packed into boxes of up to ``LEAF`` points, and these into larger boxes."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.leaves = list(self._pack(np.arange(len(points))))
        self.levels = [np.array([points[leaf].max(axis=0) for leaf in self.leaves])]
        while len(self.levels[-1]) > LEAF:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), LEAF), axis=0))

    def _pack(self, members: np.ndarray) -> Iterator[np.ndarray]:
        if len(members) <= LEAF:
            yield members
            return
        widest = int(np.argmax(np.ptp(self.points[members], axis=0)))
        order = members[np.argsort(self.points[members, widest], kind="stable")]
        yield from self._pack(order[: len(order) // 2])
        yield from self._pack(order[len(order) // 2 :])

    def search(self, point: np.ndarray, overlap: int) -> np.ndarray:
        """Members of the leaves whose upper corner allows ``overlap`` with ``point``."""
        boxes = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            boxes = boxes[np.minimum(self.levels[depth][boxes], point).sum(axis=1) >= overlap]
            if depth:
                boxes = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
                boxes = boxes[boxes < len(self.levels[depth - 1])]
        return np.concatenate([self.leaves[box] for box in boxes]) if len(boxes) else np.empty(0, np.int64)


def linked_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect everything that links of the threshold connect (a spanning forest)."""
    sizes = np.array([len(s) for s in sets])
    points = np.array([np.bincount((s >> U64(40)).astype(np.int64) % COORDINATES, minlength=COORDINATES) for s in sets])
    tree, group = BoxTree(points), np.arange(len(sets))
    for i, shingles in enumerate(sets):
        near = tree.search(points[i], -(-percent * len(shingles) // 100))
        near = near[(near < i) & (group[near] != group[i])]
        needed = -(-percent * (sizes[near] + sizes[i]) // (100 + percent))
        near = near[np.minimum(points[near], points[i]).sum(axis=1) >= needed]
        for j in near:
            if group[j] == group[i]:
                continue
            at = np.minimum(np.searchsorted(shingles, sets[j]), len(shingles) - 1)
            both = int((shingles[at] == sets[j]).sum())
            if 100 * both >= percent * (len(shingles) + len(sets[j]) - both):
                group[group == group[i]] = group[j]
                yield i, int(j)


def _verify(table: pa.Table, words: int, percent: int) -> pa.Table:
    ids = table.column("id").to_pylist()
    sets = list(shingle_sets(table.column("text").combine_chunks(), words))
    pairs = list(linked_pairs(sets, percent))
    return pa.table(
        {"a": pa.array([ids[i] for i, _ in pairs], pa.int64()), "b": pa.array([ids[j] for _, j in pairs], pa.int64())}
    )


def _candidate_groups(points: DataFrame) -> DataFrame:
    """(``leader``, ``class``, ``set_key``, ``n_shingles``) of all points that share a cell."""
    cells = points.filter(F.size("cells") > 0).select(
        "set_key", "n_shingles", F.explode(F.arrays_zip("cells", "classes")).alias("c")
    )
    short = F.substring("set_key", 1, 8)
    cells = cells.select(short.alias("point"), F.col("c.cells").alias("cell"), F.col("c.classes").alias("class"))
    leader = F.expr("min(point) OVER (PARTITION BY cell, class)")
    led = cells.withColumn("leader", leader).filter("leader <> point").select("leader", "class", "point").distinct()
    led = materialize(led)
    leaders = led.select("leader", "class", F.col("leader").alias("point")).distinct()
    return led.unionByName(leaders)


def link_similar_texts(df: DataFrame, key: str, text: str, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_shingles`` and ``component_id``.

    Texts link when they share at least ``percent`` percent of their distinct shingles of
    ``words`` words (intersection over union); ``component_id`` is the smallest ``key`` reachable
    by links. A text shorter than a shingle has its whole word sequence as the one shingle. NULL
    and blank texts have none and link with nothing. ``key`` must be a unique integer.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    schema = "id long, n_shingles long, set_key binary, cells array<long>, classes array<tinyint>"
    points = materialize(rows.mapInArrow(partial(_points, words=words, percent=percent), schema))
    classes = points.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("rep"), F.first("n_shingles").alias("n_shingles")
    )
    groups = _candidate_groups(points)
    members = groups.join(classes.withColumn("point", F.substring("set_key", 1, 8)), "point")
    members = materialize(members.select("leader", "class", F.col("rep").alias("id"), "n_shingles"))
    # A group too large for one task is cut into blocks, and every pair of blocks is one task.
    blocks = members.groupBy("leader", "class").agg(F.sum("n_shingles").alias("_total"))
    blocks = blocks.select("leader", "class", F.ceil(F.col("_total") / GROUP_SHINGLES).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    placed = members.join(blocks, ["leader", "class"]).withColumn("_own", own)
    others = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    placed = placed.select("leader", "class", "id", "_own", others.alias("_other")).select(
        "leader", "class", "id", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j")
    )
    texts = rows.join(broadcast_if_small(placed), "id")
    links = texts.groupBy("leader", "class", "_i", "_j").applyInArrow(
        lambda table: _verify(table, words, percent), "a long, b long"
    )
    roots = component_roots(materialize(links))
    named = classes.join(roots, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("root", "rep").alias("component_id")
    )
    return points.select("id", "n_shingles", "set_key").join(named, "set_key", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
