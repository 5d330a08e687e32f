"""Mix sources to target weights by hierarchical budgeting.

A token budget flows down a tree of grouping columns (for instance domain, language, source).
Each node shares its budget among its children by weight. A child that cannot use its share, even
when all its documents are repeated ``max_epochs`` times, passes the rest to its siblings; only
what a whole subtree cannot use reaches the siblings of its parent. Each leaf then takes a prefix
of its documents in a seeded order that differs from epoch to epoch.

The tree is a small table with one row per leaf. A leaf may hold most of the corpus: its cut is
found from sums per hash slice and an exact look into the one slice that the budget ends in, so a
leaf is never sorted as a whole, and the documents themselves are not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.joins import broadcast_if_small
from roadlens.operators.materialize import materialize

SLICES = 1024
MISSING = "\u0000missing"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(column: str, weights: Mapping[str, float] | None, size: Column, temper: float) -> Column:
    """The listed weight of a child (1 when not listed), or its size to the power ``temper``."""
    if weights is None:
        return F.pow(size, F.lit(temper))
    chosen = F.lit(1.0)
    for value, weight in weights.items():
        chosen = F.when(F.col(column) == value, F.lit(float(weight))).otherwise(chosen)
    return chosen


def share_budget(
    leaves: DataFrame,
    levels: list[str],
    weights: Mapping[str, Mapping[str, float]],
    budget: float,
    temper: float,
    max_epochs: int,
) -> DataFrame:
    """Add ``allotted`` to a table of leaves (``levels``, ``tokens``), from the root downward.

    With children sorted by capacity over weight, the common rate is the largest of (budget -
    capacity before a child) / (weight from that child on); each child gets its weight times that
    rate, or its capacity when that is less.
    """
    shared = leaves.withColumn("allotted", F.lit(float(budget)))
    for depth, level in enumerate(levels):
        parent, node = levels[:depth], levels[: depth + 1]
        nodes = shared.groupBy(*node).agg(F.sum("tokens").alias("_size"), F.first("allotted").alias("_budget"))
        nodes = nodes.withColumn("_cap", F.col("_size") * F.lit(float(max_epochs))).withColumn(
            "_w", _weight(level, weights.get(level), F.col("_size"), temper)
        )
        usable = F.when((F.col("_w") > 0) & (F.col("_cap") > 0), F.col("_cap") / F.col("_w"))
        nodes = nodes.withColumn("_ratio", usable)
        siblings = Window.partitionBy(*parent)
        ordered = siblings.orderBy(F.col("_ratio").asc_nulls_last(), F.col(level))
        before = F.coalesce(
            F.sum("_cap").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
        )
        onward = F.sum("_w").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        rate = F.when(F.col("_ratio").isNotNull(), (F.col("_budget") - before) / onward)
        nodes = nodes.withColumn("_rate", rate).withColumn("_rate", F.max("_rate").over(siblings))
        given = F.least(F.col("_cap"), F.greatest(F.lit(0.0), F.col("_rate") * F.col("_w")))
        nodes = nodes.select(*node, F.coalesce(given, F.lit(0.0)).alias("_given"))
        shared = shared.join(nodes, node).withColumn("allotted", F.col("_given")).drop("_given")
    return shared


def mix_sources(
    df: DataFrame,
    key: str,
    levels: Mapping[str, Column],
    tokens: Column,
    budget_share: float,
    weights: Mapping[str, Mapping[str, float]] | None = None,
    temper: float = 1.0,
    max_epochs: int = 4,
    seed: int = 0,
    keep_all: bool = False,
) -> DataFrame:
    """Rows of ``df`` chosen to the target weights, with ``epoch`` (from 0) and ``mixed_tokens``.

    ``budget_share`` is the size of the mix relative to all tokens. Levels without ``weights``
    weigh each child by its tokens to the power ``temper`` (1: as they come, 0: all alike). A row
    taken in several epochs appears once per epoch; the document that a budget ends in is kept
    whole. NULL in a level is a group of its own. Rows without tokens use no budget and are kept
    once. With ``keep_all`` a leaf above its share is kept whole, so that the mix only repeats
    scarce leaves and leaves no row out. An empty table gives an empty result.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    by_name = {n: weights[level] for n, level in zip(names, levels) if level in (weights or {})}
    keyed = df.select(
        "*",
        *[F.coalesce(c.cast("string"), F.lit(MISSING)).alias(n) for n, c in zip(names, levels.values())],
        F.coalesce(tokens, F.lit(0)).cast("long").alias("_tokens"),
    )
    narrow = materialize(keyed.select(*names, F.col(key).alias("_key"), "_tokens"))
    leaves = materialize(narrow.groupBy(*names).agg(F.sum("_tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    shared = share_budget(leaves, names, by_name, total * min(budget_share, max_epochs), temper, max_epochs)
    # A rounding error of a token must not open another epoch.
    epochs = F.when(F.col("tokens") > 0, F.floor((F.col("allotted") + 0.5) / F.col("tokens"))).otherwise(1)
    shared = shared.withColumn("_full", epochs.cast("int"))
    rest = F.greatest(F.lit(0.0), F.col("allotted") - F.col("_full") * F.col("tokens"))
    shared = materialize(shared.select(*names, "_full", rest.alias("_rest")))

    def place(of: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col("_full"), F.col(of))

    placed = narrow.filter("_tokens > 0").join(broadcast_if_small(shared.filter("_rest >= 1")), names)
    placed = placed.select(*names, "_rest", "_tokens", place("_key").alias("_place"))
    slice_of = F.shiftrightunsigned(F.col("_place").bitwiseXOR(F.lit(-(2**63))), 64 - SLICES.bit_length() + 1)
    placed = placed.withColumn("_slice", slice_of)
    slices = placed.groupBy(*names, "_rest", "_slice").agg(F.sum("_tokens").alias("_sum"))
    up_to = F.sum("_sum").over(Window.partitionBy(*names).orderBy("_slice"))
    last = slices.withColumn("_before", up_to - F.col("_sum")).filter(
        (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_sum") >= F.col("_rest"))
    )
    last = materialize(last.select(*names, "_slice", "_before"))
    inside = placed.join(broadcast_if_small(last), [*names, "_slice"])
    running = F.sum("_tokens").over(
        Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    reached = inside.withColumn("_end", F.col("_before") + running).filter("_end >= _rest")
    cuts = reached.groupBy(*names).agg(F.min("_place").alias("_cut"))
    plan = materialize(shared.join(cuts, names, "left"))

    taken = F.col("_full") + F.when(place(key) <= F.col("_cut"), 1).otherwise(0)
    taken = F.when(F.col("_tokens") > 0, F.greatest(taken, F.lit(int(keep_all)))).otherwise(1)
    chosen = keyed.join(broadcast_if_small(plan), names).withColumn("_taken", taken).filter("_taken > 0")
    kept = [c for c in df.columns if c not in ("epoch", "mixed_tokens")]
    return chosen.select(
        *kept,
        F.explode(F.sequence(F.lit(0), F.col("_taken") - 1)).alias("epoch"),
        F.col("_tokens").alias("mixed_tokens"),
    )
