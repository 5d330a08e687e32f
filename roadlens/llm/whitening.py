"""Whitening of embedding vectors from exact integer cross-products.

Components are scaled to integers. Tasks keep, for blocks of rows, one bitmap per dimension and bit
(a bit plane); the number of rows that two planes share, weighted by the planes' values, adds up to
the exact product of two dimensions. Sums over all tasks are centred as integers, so that no
rounding enters before the covariance is decomposed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

SCALE, SHIFT = 64, 1_000_000
#: Larger components count as this much; their products still fit the sums.
LARGEST = float(1 << 34)
BLOCK_ROWS = 8192


class Whitening(NamedTuple):
    """Fitted on ``count`` different vectors with per-dimension ``sums``.

    ``directions`` (dimension, component) are unit eigenvectors by falling ``variances``;
    ``explained`` is their share of all variance, ``identity_error`` the largest entry by which the
    whitened vectors' covariance differs from the identity.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def is_usable(vector: Column) -> Column:
    """Whether a vector is present and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def as_integers(vector: Column) -> Column:
    """``floor(SCALE * c) + SHIFT`` for every component c."""
    def scaled(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE) + SHIFT

    return F.transform(vector, scaled)


def to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of integers; vectors shorter than ``width`` go on as if their components were 0."""
    rows = np.full((len(vectors), width), SHIFT, np.int64)
    sizes = np.diff(vectors.offsets.to_numpy())
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return rows


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums over ``rows`` of the products of any two dimensions, as Python integers."""
    low = rows.min(axis=0)
    shifted, width = rows - low, rows.shape[1]
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((bits, width, -(-len(rows) // 64) * 64), np.uint8)
    for bit in range(bits):
        planes[bit, :, : len(rows)] = (shifted >> bit & 1).T
    words = np.packbits(planes, axis=2).view(np.uint64)
    by_weight = np.zeros((2 * bits - 1, width, width), np.int64)
    for bit in range(bits):
        for i in range(width):
            shared = np.bitwise_count(words[bit, i] & words).sum(axis=2, dtype=np.int64)
            by_weight[bit : bit + bits, i] += shared
    products = sum(shared.astype(object) << weight for weight, shared in enumerate(by_weight))
    sums, low = shifted.sum(axis=0).astype(object), low.astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + len(rows) * np.outer(low, low)


def _partial_sums(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Per task: the products of dimensions i <= j, the sums (j = -1) and the row count (both -1)."""
    count, sums, products = 0, np.zeros(width, object), np.zeros((width, width), object)
    for batch in batches:
        rows = to_matrix(batch.column("vector"), width)
        for at in range(0, len(rows), BLOCK_ROWS):
            products = products + cross_products(rows[at : at + BLOCK_ROWS])
        count, sums = count + len(rows), sums + rows.sum(axis=0)
    if count:
        i, j = np.triu_indices(width)
        total = [*products[i, j], *sums, count]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*i, *range(width), -1], pa.int32()),
                pa.array([*j, *[-1] * width, -1], pa.int32()),
                pa.array([Decimal(int(x)) for x in total], pa.decimal128(38, 0)),
            ],
            names=["i", "j", "total"],
        )


def fit_whitening(df: DataFrame, vector: str, components: int = 16) -> Whitening | None:
    """Learn from each different vector once; None without any usable vector.

    Directions in which all vectors agree can't be whitened and are left out, so there may be fewer
    than ``components``. What reaches the driver depends on the number of dimensions alone.
    """
    usable = df.filter(is_usable(F.col(vector))).select(as_integers(F.col(vector)).alias("vector"))
    width = usable.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return None
    sums = usable.distinct().mapInArrow(partial(_partial_sums, width=width), "i int, j int, total decimal(38,0)")
    total = {(i, j): int(t) for i, j, t in sums.groupBy("i", "j").agg(F.sum("total")).collect()}
    count, mean = total[-1, -1], [total[i, -1] for i in range(width)]
    covariance = np.empty((width, width))
    for i in range(width):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = (count * total[i, j] - mean[i] * mean[j]) / count**2
    variances, directions = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-variances) if variances[i] > width * 1e-14 * variances.max()][:components]
    variances, directions = variances[order], directions[:, order]
    whitened = directions.T @ covariance @ directions / np.sqrt(np.outer(variances, variances))
    error = np.abs(whitened - np.eye(len(order))).max(initial=0.0)
    return Whitening(count, np.array(mean, object), directions, variances, variances / np.trace(covariance), float(error))


def _whiten(batches: Iterator[pa.RecordBatch], fitted: Whitening) -> Iterator[pa.RecordBatch]:
    count, width = fitted.count, len(fitted.sums)
    onto = fitted.directions / np.sqrt(fitted.variances)

    def exact(largest: int) -> type:
        return np.int64 if largest < 1 << 63 else object

    for batch in batches:
        rows = to_matrix(batch.column("vector"), width)
        kind = exact(int(np.abs(rows).max(initial=0)) * count + int(np.abs(fitted.sums).max()))
        centred = rows.astype(kind) * count - fitted.sums.astype(kind)
        squares = centred.astype(exact(width * int(np.abs(centred).max(initial=0)) ** 2)) ** 2
        deviation = [d if d < 1 << 63 else None for d in squares.sum(axis=1).tolist()]
        whitened = (centred / count).astype(float) @ onto
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * onto.shape[1]
        lists = pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(deviation, pa.int64()), lists], names=["row", "deviation", "whitened"]
        )


def whiten_vectors(df: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """Usable rows with ``whitened``, their coordinates along the fitted directions, and ``deviation``.

    ``deviation`` is the squared distance from the mean, times the squared count, as an exact
    integer; NULL where it exceeds a long. Rows whose vector is NULL or holds NULL or non-finite
    components are left out; columns named ``deviation`` or ``whitened`` are replaced.
    """
    usable = df.filter(is_usable(F.col(vector)))
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("deviation", "whitened")]
    rows = usable.select(F.struct(*kept).alias("row"), as_integers(F.col(vector)).alias("vector"))
    added = [StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]
    return rows.mapInArrow(partial(_whiten, fitted=fitted), StructType([rows.schema["row"], *added])).select(
        "row.*", "deviation", "whitened"
    )
