"""Merkle manifests against trees built one node at a time."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm.manifest import build_manifest, fold, layout, prove_rows, row_digest, steps_digest


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([sha(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def beside(tree: list[list[str]], at: int) -> list[str]:
    return [level[at >> up ^ 1] for up, level in enumerate(tree[:-1]) if at >> up ^ 1 < len(level)]


def test_layout_keeps_subtrees_together():
    for count in range(1, 12):
        places = layout(count)
        assert sorted(np.concatenate(places)) == list(range((1 << count) - 1))
    # Four levels: the top three nodes, then the four subtrees below them.
    assert [p.tolist() for p in layout(4)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


def test_row_digest_tells_values_apart(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string")
    assert row.select(row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == sha("2:12-2:é")


@pytest.mark.parametrize("sizes", [{"en": 2500, "de": 1, None: 3, "fr": 1024, "": 1025}, {"en": 1}, {str(i): 2 for i in range(1030)}])
def test_proofs_lead_to_the_root(spark, sizes):
    rows = [(name, i, f"{name}{i}", "clash", "clash") for name, n in sizes.items() for i in range(n)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "name string, id long, value string, tree string, root string").repartition(5)
    df = df.withColumn("leaf", row_digest(F.col("value")))
    manifest = build_manifest(df, "name", "id", "leaf")
    trees = {name: levels([sha(f"{len(f'{name}{i}'.encode())}:{name}{i}") for i in range(n)]) for name, n in sizes.items()}
    names = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    top = levels([trees[name][-1][0] for name in names])
    assert manifest.root == top[-1][0]
    proven = prove_rows(manifest)
    assert proven.columns == ["name", "id", "value", "tree", "leaf", "subroot", "root", "steps"]
    folded = fold(F.col("leaf"), F.col("steps")).alias("folded")
    found = proven.select("name", "id", "tree", "subroot", "root", folded, steps_digest(F.col("steps")).alias("proof")).collect()
    assert len(found) == len(rows)
    for r in found:
        way = beside(trees[r.name], r.id) + beside(top, names.index(r.name))
        assert (r.tree, r.subroot, r.root, r.folded) == ("clash", trees[r.name][-1][0], top[-1][0], top[-1][0])
        assert r.proof == sha(*way)


def test_repeated_missing_and_no_rows(spark):
    df = spark.createDataFrame([("en", 1, "a")] * 3 + [("en", None, "b"), (None, None, "c")], "name string, id long, value string")
    df = df.withColumn("leaf", row_digest(F.col("value")))
    manifest = build_manifest(df, "name", "id", "leaf")
    folded = {r[0] for r in prove_rows(manifest).select(fold(F.col("leaf"), F.col("steps"))).collect()}
    assert folded == {manifest.root}
    assert prove_rows(manifest).filter(fold(F.lit(sha("forged")), F.col("steps")) == F.col("root")).count() == 0
    none = build_manifest(df.limit(0), "name", "id", "leaf")
    assert none.root == "" and prove_rows(none).count() == 0
