"""Exact search for the vectors with the largest inner products with a query.

Vectors are dealt into shards.  A shard's index holds, for every dimension,
posting segments: the vectors whose component has one quantised value.  Queries
take the segments by descending impact on their scores.  At any time each vector's
score lies between what it has gathered and that plus the most that its missing
postings can add, so that the vectors that may still be among the best are known
for certain.  Once these are few, they are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
LEVELS = 8
SHARD_ROWS = 8192
BLOCK_QUERIES = 1024
QUERIES_AT_ONCE = 128
CHECKS = 4
FEW = 8


def quantised(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; null for vectors that are null or hold nulls or non-finite values."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of one length; shorter vectors go on with zeros."""
    rows = column.combine_chunks()
    sizes, values = np.diff(rows.offsets.to_numpy()), rows.flatten().to_numpy()
    out = np.zeros((len(sizes), max(1, int(sizes.max(initial=0)))), "int64")
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


class ImpactIndex:
    """Posting segments of a shard: by dimension and quantised component, the vectors that have it."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype("f8")
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        self.step = (self.high - self.low) // LEVELS + 1
        level = (vectors - self.low) // self.step
        self.segment = level + np.arange(vectors.shape[1]) * LEVELS
        self.used = np.bincount(self.segment.ravel(), minlength=vectors.shape[1] * LEVELS) > 0

    def candidates(self, queries: np.ndarray, k: np.ndarray) -> list[np.ndarray]:
        """Per query, positions that hold every vector among its ``k`` best, ties included.

        The queries take each segment together, in the order of its highest
        impact on any of them; a query leaves once its candidates are few.
        """
        size, dimensions = self.vectors.shape
        # A posting's impact is how far it lifts the score over the dimension's least product.
        least = np.minimum(queries * self.low, queries * self.high)
        bottom = self.low[:, None] + np.arange(LEVELS) * self.step[:, None]
        top = np.minimum(bottom + self.step[:, None] - 1, self.high[:, None])
        impact = np.maximum(queries[:, :, None] * bottom, queries[:, :, None] * top) - least[:, :, None]
        impact = np.where(self.used, impact.reshape(len(queries), -1), 0).astype("f8")
        rounding = 1e-12 * (np.abs(queries).astype("f8") @ np.maximum(np.abs(self.low), np.abs(self.high)))
        found, left = [np.arange(size)] * len(queries), np.nonzero(size > FEW * k)[0]
        gathered, taken = np.zeros((len(left), size)), np.zeros(dimensions * LEVELS, bool)
        for part in np.array_split(np.argsort(-impact.max(axis=0, initial=0), kind="stable"), CHECKS):
            if not len(left):
                break
            now = np.zeros_like(taken)
            now[part] = True
            taken |= now
            postings = now[self.segment]
            gathered += queries[left].astype("f8") @ np.where(postings, self.vectors, 0).T - least[left].astype("f8") @ postings.T.astype("f8")
            # The most that a dimension still adds to a vector whose posting is missing.
            missing = np.where(taken, 0, impact[left]).reshape(len(left), dimensions, LEVELS).max(axis=2)
            most = gathered + missing @ (~taken[self.segment]).T.astype("f8")
            at = size - k[left]
            bar = np.partition(gathered, np.unique(at), axis=1)[np.arange(len(left)), at]
            possible = most >= (bar - 2 * rounding[left])[:, None]
            done = (possible.sum(axis=1) <= FEW * k[left]) | taken.all()
            for n in np.nonzero(done)[0]:
                found[left[n]] = np.nonzero(possible[n])[0]
            left, gathered = left[~done], gathered[~done]
        return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
          vector_column: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both tables hold ids and arrays of longs.  Returns ``query_id``, ``rank``
    (from 1), the id and ``score``; ties go to the smaller id, and a query never
    finds its own id.  Rows with a null id or vector take no part; shorter
    vectors count as going on with zeros.  Repeated rows are found one by one.
    A query with fewer than ``k`` candidates finds them all.
    """
    known = F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()
    vectors, queries = (x.where(known).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
                        for x in (vectors, queries.distinct()))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, times: int) -> DataFrame:
        salted = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(parts)).cast("int").alias(own)
        return rows.select("id", "vector", salted, F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if asked.num_rows and rows.num_rows:
            queries_, vectors_ = matrix(asked["vector"]), matrix(rows["vector"])
            wide = max(queries_.shape[1], vectors_.shape[1])
            queries_, vectors_ = (np.pad(x, ((0, 0), (0, wide - x.shape[1]))) for x in (queries_, vectors_))
            ids, index = rows["id"].to_numpy(), ImpactIndex(vectors_)
            for at in range(0, len(queries_), QUERIES_AT_ONCE):
                some, some_ids = (x[at : at + QUERIES_AT_ONCE] for x in (queries_, asked["id"].to_numpy()))
                own = np.array([(ids == query_id).sum() for query_id in some_ids])
                for query_id, query, members in zip(some_ids, some, index.candidates(some, np.minimum(len(ids), k + own))):
                    members = members[ids[members] != query_id]
                    scores = vectors_[members] @ query
                    best = np.lexsort([ids[members], -scores])[:k]
                    for column, values in zip(found, (np.full(len(best), query_id), ids[members][best], scores[best])):
                        column.append(values)
        return pa.table({name: np.concatenate([np.zeros(0, "int64"), *x]) for name, x in zip(("query_id", "id", "score"), found)})

    by_shard = (
        dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
        .cogroup(dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = by_shard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
