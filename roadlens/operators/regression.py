"""Least-squares effects of several factors within groups."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A factor whose variation is explained by the factors before it up to this share adds nothing.
UNEXPLAINED = 1e-9


def within_group_effects(rows: DataFrame, group: str, target: str, factors: list[str]) -> DataFrame:
    """Effect of every factor on ``target`` when the others stay equal, with an intercept per group.

    Spark adds up the co-moments around each group's means, so only one row of sums reaches the
    solver whatever the number of rows. Returns one row per factor: ``effect`` per unit,
    ``typical_effect`` per standard deviation within the groups, and the number of ``rows``. A
    factor that is constant within groups, or a linear combination of those before it, has NULL
    effects.
    """
    names = [*factors, target]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    per_group = rows.select(group, *[F.col(c).cast("double").alias(c) for c in names]).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs]
    )
    sums = per_group.agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(f"c{i}_{j}")) for i, j in pairs]).first()
    n = sums["n"] or 0
    moments = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums[1:]):
        moments[i, j] = moments[j, i] = value or 0.0
    used: list[int] = []
    for i in range(len(factors)):
        explained = moments[i, used] @ np.linalg.solve(moments[np.ix_(used, used)], moments[used, i]) if used else 0.0
        if moments[i, i] - explained > UNEXPLAINED * moments[i, i]:
            used.append(i)
    effects = dict(zip(used, np.linalg.solve(moments[np.ix_(used, used)], moments[used, -1]).tolist())) if used else {}
    out = [
        (name, effects.get(i), effects[i] * math.sqrt(moments[i, i] / n) if i in effects else None, n)
        for i, name in enumerate(factors)
    ]
    return rows.sparkSession.createDataFrame(out, "factor string, effect double, typical_effect double, rows bigint")
