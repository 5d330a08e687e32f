"""Effects within groups equal a least-squares fit with one dummy column per group."""

from __future__ import annotations

import numpy as np
import pytest

from roadlens.operators.regression import within_group_effects


def test_effects_match_a_fit_with_group_dummies(spark):
    rng = np.random.default_rng(5)
    group = rng.integers(0, 6, 400)
    a, b = rng.normal(500, 80, 400) + 50 * group, rng.normal(0, 1, 400)
    y = 90 - 0.02 * a - 3 * b + 4 * group + rng.normal(0, 1, 400)
    flat = group * 2.0
    rows = spark.createDataFrame(
        [tuple(map(float, r)) for r in zip(group, a, flat, 2 * a + 1, b, y)],
        "g double, a double, flat double, twice double, b double, y double",
    )
    got = {r.factor: r for r in within_group_effects(rows, "g", "y", ["a", "flat", "twice", "b"]).collect()}
    fit = np.linalg.lstsq(np.column_stack([a, b, np.eye(6)[group]]), y, rcond=None)[0]
    assert got["a"].effect == pytest.approx(fit[0]) and got["b"].effect == pytest.approx(fit[1])
    assert got["flat"].effect is None and got["twice"].typical_effect is None
    spread = np.sqrt(np.mean([(b[i] - b[group == group[i]].mean()) ** 2 for i in range(400)]))
    assert got["b"].typical_effect == pytest.approx(fit[1] * spread) and got["b"].rows == 400


def test_no_rows_give_no_effects(spark):
    rows = spark.createDataFrame([], "g long, a double, y double")
    assert [tuple(r) for r in within_group_effects(rows, "g", "y", ["a"]).collect()] == [("a", None, None, 0)]
