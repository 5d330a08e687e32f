"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. A block of rows keeps one bitmap per component and bit (its
slices). A query adds the slices, weighted by the bits of its own components, with bitmap
arithmetic, which gives the slices of an approximate score for 64 rows at a time. Reading those
from the most significant slice down finds the k-th best score; rows that the quantisation error
could lift above it are resolved with exact inner products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
# A block is moved and sliced once for so many queries, which take far longer than the slicing.
QUERY_ROWS = 8192
SLICES = 7


class BitSlicedBlock:
    """Bitmaps of a block: ``slices[d, j]`` has the rows whose component ``d`` has bit ``j`` set."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        low = rows.min(axis=0)
        span = int((rows - low).max())
        self.shift = max(0, span.bit_length() - SLICES)
        quantised = (rows - low) >> self.shift
        words = -(-len(rows) // 64)
        bits = np.zeros((rows.shape[1], SLICES, words * 64), np.uint8)
        for j in range(SLICES):
            bits[:, j, : len(rows)] = ((quantised >> j) & 1).T
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        present = np.zeros(words * 64, np.uint8)
        present[: len(rows)] = 1
        self.present = np.packbits(present, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the sum of |q| times the component, or times its complement where q < 0."""
        chosen = np.where((query < 0)[:, None, None], ~self.slices, self.slices)
        weights = np.abs(query)
        planes: list[list[np.ndarray]] = [[] for _ in range(64)]
        for i in range(int(weights.max(initial=0)).bit_length()):
            with_bit = chosen[(weights >> i) & 1 == 1]
            for j in range(SLICES):
                planes[i + j].append(with_bit[:, j])
        total = []
        for p in range(63):
            terms = np.concatenate(planes[p]) if planes[p] else np.zeros((0, len(self.present)), np.uint64)
            while len(terms) > 1:
                thirds = len(terms) // 3
                a, b, c = (terms[i * thirds : (i + 1) * thirds] for i in range(3)) if thirds else (terms[:1], terms[1:], 0)
                half = a ^ b
                planes[p + 1].append((a & b) | (half & c))
                terms = np.concatenate([half ^ c, terms[3 * thirds :]]) if thirds else half ^ c
            total.append(terms[0] if len(terms) else np.zeros_like(self.present))
            if not any(planes[p + 1 :]):
                break
        return total

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` best for ``query``."""
        total = self.scores(query)
        above, equal, cut = np.zeros_like(self.present), self.present, 0
        for p in range(len(total) - 1, -1, -1):
            with_bit = above | (equal & total[p])
            if int(np.bitwise_count(with_bit).sum()) >= k:
                equal, cut = equal & total[p], cut | (1 << p)
            else:
                above, equal = with_bit, equal & ~total[p]
        # The bits shifted out add less than one unit of every weight.
        cut = max(0, cut - int(np.abs(query).sum()) * (self.shift > 0))
        above, equal = np.zeros_like(self.present), self.present
        for p in range(len(total) - 1, -1, -1):
            if cut >> p & 1:
                equal = equal & total[p]
            else:
                above, equal = above | (equal & total[p]), equal & ~total[p]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def best_rows(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query id, row id, score) of each query's ``k`` best other rows; ties go to the smaller id."""
    block, found = BitSlicedBlock(rows), []
    for query_id, query in zip(query_ids, queries):
        near = block.candidates(query, k + 1)
        near = near[ids[near] != query_id]
        score = rows[near] @ query
        best = np.lexsort((ids[near], -score))[:k]
        found.extend(zip([int(query_id)] * len(best), ids[near][best].tolist(), score[best].tolist()))
    return found


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.zeros((table.num_rows, width), np.int64)
    vectors = table.column("vector").combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return table.column("id").to_numpy(), rows


def top_by_inner_product(df: DataFrame, key: str, vector: str, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of the ``k`` best rows of every query.

    Components count as ``floor(scale * x)``; the score is the integer inner product, and ties go to
    the smaller ``key``. Rows for which ``is_query`` holds are queries; candidates are all rows but
    the query itself. Vectors that are NULL or hold NULL or non-finite components take no part, and
    a shorter vector counts as ending in zeros. Scaled components must stay below 2^24.
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = df.filter(F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector"), is_query.alias("asks")
    )
    asking = F.coalesce(F.col("asks"), F.lit(False))
    count, queries, width = rows.agg(F.count("*"), F.count_if(asking), F.max(F.size("vector"))).first()
    blocks, query_blocks = max(1, -(-count // BLOCK_ROWS)), max(1, -(-queries // QUERY_ROWS))
    own_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("b")
    own_query_block = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("q")
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (blocks, query_blocks)]
    candidates = rows.select("id", "vector", own_block, every[1].alias("q"))
    asked = rows.filter(asking).select("id", "vector", every[0].alias("b"), own_query_block)

    def search(left, right):
        found = best_rows(*_matrix(left, width), *_matrix(right, width), k) if left.num_rows and right.num_rows else []
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "id", "score"), columns)})

    found = candidates.groupBy("b", "q").cogroup(asked.groupBy("b", "q")).applyInArrow(
        search, "query_id long, id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
