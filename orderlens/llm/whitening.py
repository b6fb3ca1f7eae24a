"""Whitening of embeddings from exact covariances.

Components are turned into integers.  Of each block of distinct vectors, every
dimension is cut into bit planes, and a plane packs 64 vectors into a word.  The
bits that two planes have in common, weighted by the planes' values, add up to
the exact cross-product of two dimensions.  Sums and cross-products are centred
as integers too, so that nothing is rounded before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 64
MOST_COMPONENTS = 16
#: Components end here on both sides, which leaves room for exact sums over a block.
LIMIT = 1 << 40
BLOCK_ROWS = 1 << 16
#: Directions with a smaller part of the whole variance hold nothing but rounding errors.
LEAST_PART = 1e-12
EXACT = "decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: vectors counted, sums per dimension, scaled eigenvectors as columns, and figures on them."""

    n: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def integer_vectors(batch: pa.RecordBatch, column: str, scale: int) -> tuple[np.ndarray, list[bytes]]:
    """Positions of the vectors without null or non-finite entries, and ``floor(scale * x)`` of these as bytes.

    Zeros at the end are left out, so that shorter vectors count as going on with zeros.
    """
    rows = batch.column(column)
    at = np.nonzero(rows.is_valid().to_numpy(zero_copy_only=False))[0]
    rows = rows.drop_null()
    values = rows.flatten().cast("double").to_numpy(zero_copy_only=False)  # nulls become NaN
    borders = np.concatenate([[0], np.cumsum(rows.value_lengths().to_numpy(zero_copy_only=False))]).astype("i8")
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    good = bad[borders[1:]] == bad[borders[:-1]]
    whole = np.clip(np.floor(scale * np.where(np.isfinite(values), values, 0)), -LIMIT, LIMIT).astype("<i8").tobytes()
    return at[good], [whole[8 * a : 8 * b].rstrip(b"\0") for a, b in zip(borders[:-1][good].tolist(), borders[1:][good].tolist())]


def matrix(vectors: list[bytes], dimensions: int = 0) -> np.ndarray:
    """Vectors given as bytes, one per row."""
    width = 8 * max(dimensions, -(-max(map(len, vectors), default=0) // 8))
    return np.frombuffer(b"".join(x.ljust(width, b"\0") for x in vectors), "<i8").reshape(len(vectors), width // 8)


def cross_products(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the dimensions and of all products of two of them, as Python integers."""
    rows, dimensions = vectors.shape
    low = vectors.min(axis=0)
    shifted = vectors - low
    bits = max(1, int(shifted.max()).bit_length())
    padded = np.zeros((dimensions, -(-rows // 64) * 64), "i8")
    padded[:, :rows] = shifted.T
    planes = np.stack([np.packbits((padded >> bit & 1).astype("u1"), axis=1).view("u8") for bit in range(bits)], axis=1)
    flat, weights = planes.reshape(dimensions * bits, -1), 1 << np.arange(bits)
    sums = (np.bitwise_count(planes).sum(axis=2, dtype="i8") @ weights).astype(object)
    products = np.zeros((dimensions, dimensions), object)
    for n, plane in enumerate(flat):
        first, bit = divmod(n, bits)
        common = np.bitwise_count(planes[first:] & plane).sum(axis=2, dtype="i8") @ weights
        products[first, first:] += common.astype(object) * (1 << bit)
    products += np.triu(products, 1).T
    low = low.astype(object)
    products += np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    return sums + rows * low, products


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``i``, ``j`` and the sum of their products, block by block; the vectors' number and sums have ``i`` -1."""

    def summed(vectors: list[bytes]) -> pa.RecordBatch:
        sums, products = cross_products(matrix(vectors, 1))
        i, j = np.triu_indices(len(sums))
        numbers = [len(vectors), *sums, *products[i, j]]
        return pa.RecordBatch.from_pydict({
            "i": np.concatenate([np.full(len(sums) + 1, -1), i]).astype("i4"),
            "j": np.concatenate([np.arange(-1, len(sums)), j]).astype("i4"),
            "total": pa.array([Decimal(x) for x in numbers], pa.decimal128(38, 0))})

    waiting: list[bytes] = []
    for batch in batches:
        waiting += batch.column("vector").to_pylist()
        while len(waiting) >= BLOCK_ROWS:
            yield summed(waiting[:BLOCK_ROWS])
            waiting = waiting[BLOCK_ROWS:]
    if waiting:
        yield summed(waiting)


def learn(vectors: DataFrame, vector_column: str = "embedding", scale: int = SCALE, components: int = MOST_COMPONENTS) -> Whitening:
    """Fits a whitening to the distinct vectors, in integers of ``1 / scale``.

    Vectors that are null or hold null or non-finite entries take no part.
    Only the sums over all vectors reach the driver: one number for each pair of dimensions.
    """

    def integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"vector": pa.array(integer_vectors(batch, "vector", scale)[1], pa.binary())})

    distinct = vectors.select(F.col(vector_column).alias("vector")).mapInArrow(integers, "vector binary").distinct()
    totals = distinct.mapInArrow(_partial_sums, f"i int, j int, total {EXACT}").groupBy("i", "j").agg(F.sum("total").alias("total"))
    found = {(i, j): int(total) for i, j, total in totals.collect()}
    n, dimensions = found.get((-1, -1), 0), 1 + max((j for _, j in found), default=-1)
    sums = [found[-1, j] for j in range(dimensions)]
    covariance = np.zeros((dimensions, dimensions))
    for (i, j), total in found.items():
        if i >= 0:
            covariance[i, j] = covariance[j, i] = (n * total - sums[i] * sums[j]) / n**2
    variances, directions = np.linalg.eigh(covariance)
    trace = np.trace(covariance)
    best = [x for x in range(dimensions)[::-1] if variances[x] > LEAST_PART * trace][:components]
    directions = directions[:, best] / np.sqrt(variances[best])
    error = np.abs(directions.T @ covariance @ directions - np.eye(len(best))).max(initial=0)
    return Whitening(n, sums, directions, variances[best] / trace, float(error))


def with_whitened(vectors: DataFrame, whitening: Whitening, vector_column: str = "embedding", scale: int = SCALE,
                  id_column: str = "vec_id") -> DataFrame:
    """The id, ``deviation`` and array ``whitened`` of every vector that is fit for :func:`learn`.

    ``deviation`` is the squared distance from the mean, exactly, in integers
    multiplied by the number of distinct vectors.  Repeated rows and null ids
    stay; directions without any variance have no component.
    """
    n, sums, directions = whitening.n, whitening.sums, whitening.directions

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, found = integer_vectors(batch, "vector", scale)
            rows = matrix(found, len(sums))
            most = n * int(np.abs(rows).max(initial=0)) + max(map(abs, sums), default=0)
            kind = "i8" if most**2 * max(1, len(sums)) < 1 << 63 else object
            centred = n * rows.astype(kind) - np.array(sums, kind)
            squares = (centred * centred).sum(axis=1)
            deviation = pa.array(squares).cast(pa.decimal128(38, 0)) if kind == "i8" else pa.array(map(Decimal, squares), pa.decimal128(38, 0))
            whitened = (centred / max(1, n)).astype("f8") @ directions
            ends = np.arange(len(at) + 1, dtype="i4") * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at)), deviation, pa.ListArray.from_arrays(ends, whitened.ravel())],
                names=[id_column, "deviation", "whitened"])

    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    return rows.mapInArrow(transform, f"`{id_column}` {rows.schema['id'].dataType.simpleString()}, deviation {EXACT}, whitened array<double>")
