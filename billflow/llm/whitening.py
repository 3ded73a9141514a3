"""Embedding whitening from exact sums over bits.

Entries are rounded down to whole multiples of 1/64. To learn, each distinct
vector counts once. Tasks lift every dimension by its least value, so that all
numbers are 0 or more, and pack each bit of them across rows into 64-bit words.
The ones that two such bit planes share, weighted by the two bits' places, add
up to the exact sum of products of two dimensions. These sums are centred as
whole numbers, so nothing cancels, before the covariance's eigenvectors are
taken.

Only one sum for every two dimensions reaches the driver, however many vectors
there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.llm.words import map_rows

#: Parts into which one unit of an entry is divided.
SCALE = 64
#: Vectors with an entry of this size or more take no part: their products would not fit a 38-digit number.
LARGEST = float(1 << 40)


@dataclass(frozen=True)
class Whitening:
    """What maps a vector of whole 64ths to components without correlation, each of variance 1."""

    n: int
    sums: list[int]  # of each dimension, over the distinct vectors
    weights: np.ndarray  # dimensions by components
    explained: list[float]  # share of the variance, by component
    identity_error: float  # largest difference of the components' covariance from the identity


def _usable(vector: Column) -> Column:
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False))


def _sixty_fourths(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def plane_products(values: np.ndarray) -> np.ndarray:
    """The exact sums, over rows, of products of every two columns of whole numbers that are 0 or more.

    They are Python's whole numbers where 64 bits could be too few.
    """
    n, size = values.shape
    width = max(1, int(values.max()).bit_length())
    exact = np.int64 if 2 * width + n.bit_length() < 63 else object
    places = np.array([1 << bit for bit in range(width)], exact)
    out = np.zeros((size, size), exact)
    block = max(64, (1 << 25) // (width * size))  # rows, so that their bits take 32 MB at most
    for first in range(0, n, block):
        rows = values[first:first + block].T.astype(np.uint64)
        bits = np.zeros((size, width, -(-rows.shape[1] // 64) * 64), np.uint8)
        for bit in range(width):
            bits[:, bit, :rows.shape[1]] = (rows >> np.uint64(bit)) & np.uint64(1)
        planes = np.packbits(bits, axis=2).view(np.uint64)
        for i in range(size):
            for place, plane in zip(places, planes[i]):
                shared = np.bitwise_count(planes[i:] & plane).sum(2, dtype=np.int64)
                out[i, i:] += place * (shared.astype(exact) @ places)
    return np.triu(out) + np.triu(out, 1).T


def _scatter(values: np.ndarray) -> np.ndarray:
    """The sums of products of any whole numbers, with a column of ones in front, as Python's own numbers."""
    values = np.column_stack([np.zeros(len(values), np.int64), values])
    least = values.min(0)
    least[0] = -1  # lifts the first column to ones
    lifted = plane_products(values - least).astype(object)
    low = least.astype(object)
    low[0] = 0
    return lifted + np.outer(low, lifted[0]) + np.outer(lifted[0], low) + lifted[0, 0] * np.outer(low, low)


def _rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The lists of an Arrow column as tables of numbers, one for each length."""
    lengths = np.diff(np.asarray(column.offsets))
    flat, starts = np.asarray(column.flatten()), np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        yield flat[starts[lengths == length][:, None] + np.arange(length)]


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        if batch.num_rows:
            for values in _rows(batch["values"]):
                size = values.shape[1]
                totals[size] = totals.get(size, 0) + _scatter(values)
    for size, total in totals.items():
        first, second = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(first), size), pa.int32()), pa.array(first, pa.int32()), pa.array(second, pa.int32()),
            pa.array([Decimal(int(x)) for x in total[first, second]], pa.decimal128(38, 0))], ["size", "i", "j", "total"])


def fit_whitening(vectors: DataFrame, components: int = 16, vector_col: str = "embedding") -> Whitening:
    """Learn the ``components`` directions of most variance from each distinct vector once.

    Null vectors, those with null, non-finite or enormous entries and empty
    ones take no part. Of vectors that differ in length, the length with the
    most distinct vectors counts. Without any, there are no components. A
    component without variance has weight 0.
    """
    column = F.col(vector_col)
    distinct = vectors.where(_usable(column)).select(_sixty_fourths(column).alias("values")).distinct()
    found = (distinct.mapInArrow(_sums, "size int, i int, j int, total decimal(38,0)")
             .groupBy("size", "i", "j").agg(F.sum("total").alias("total")).toPandas())
    if found.empty:
        return Whitening(0, [], np.zeros((0, 0)), [], 0.0)
    counts = found[(found.i == 0) & (found.j == 0)].sort_values(["total", "size"])
    size = int(counts["size"].iloc[-1])
    found = found[found["size"] == size]
    total = np.zeros((size + 1, size + 1), object)
    total[found.i, found.j] = total[found.j, found.i] = [int(x) for x in found.total]
    n, sums = total[0, 0], total[0, 1:]
    covariance = ((n * total[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(float)
    values, axes = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    values, axes, variance = values[order], axes[:, order], float(np.trace(covariance))
    real = values > size * np.finfo(float).eps * max(values[0], 0)
    weights = np.where(real, axes / np.sqrt(np.where(real, values, 1)), 0)
    error = float(np.abs(weights.T @ covariance @ weights - np.eye(len(values))).max())
    explained = [float(v) / variance if r else 0.0 for v, r in zip(values, real)]
    return Whitening(n, list(sums), weights, explained, error)


def _deviations(centred: np.ndarray) -> list | np.ndarray:
    """The exact sum of squares of each row, or None where a long can't hold it."""
    if np.square(centred.astype(float)).sum(1).max() < 2.0**62:
        return np.square(centred.astype(np.int64)).sum(1)
    return [total if total < 1 << 63 else None for total in (sum(int(x) ** 2 for x in row) for row in centred)]


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id long, deviation long, whitened array<double>) of every vector that can take part, repeated ones too.

    ``deviation`` is the sum over dimensions of the square of n times the
    vector less the sum of all n distinct vectors, in whole 64ths; null where
    a long can't hold it. ``whitened`` has one entry for each component.
    """
    column = F.col(vector_col)
    size = len(model.sums)
    rows = vectors.where(_usable(column) & (F.size(column) == size)).select(
        F.col(id_col).cast("long").alias("id"), _sixty_fourths(column).alias("values"))
    held = vectors.sparkSession.sparkContext.broadcast(model)

    def project(c: dict) -> dict:
        own = held.value
        (values,) = _rows(c["values"])
        largest = max(int(np.abs(values).max()) * own.n, *map(abs, own.sums))
        exact = np.int64 if largest < 1 << 62 else object
        centred = own.n * values.astype(exact) - np.array(own.sums, exact)
        projected = centred.astype(float) / own.n @ own.weights
        return {"vec_id": c["id"], "deviation": _deviations(centred),
                "whitened": pa.ListArray.from_arrays(
                    np.arange(len(projected) + 1, dtype=np.int32) * projected.shape[1], projected.reshape(-1))}

    return map_rows(rows, project, "vec_id long, deviation long, whitened array<double>")
