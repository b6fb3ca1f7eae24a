"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints within ``most`` differing bits agree in all of at least two of
``most`` + 2 parts.  Each distinct fingerprint goes to one bucket for every
choice of two parts, and each bucket is searched by a hierarchical index: its
fingerprints are sorted by Gray rank, so that neighbours share most bits, and
nodes over runs of neighbours hold the bits that all below them share.  Pairs of
nodes whose shared bits already differ too often are dropped with everything
below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.staging import staged

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
FAN_OUT = 8
PAIRS_AT_ONCE = 1_000_000
BUCKET_ROWS = 16_000
ROWS_AT_ONCE = 400_000
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits set in over half of the 64-bit hashes of the text's word shingles, repeats included.

    A-Z count as a-z, ASCII white space separates words; fewer words than a
    shingle are hashed as a whole, and no words give 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), "int64", len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    wide = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - wide], ends[wide:]
    ones = np.zeros(64, "int64")
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        shingles = map(joined.__getitem__, map(slice, starts[at : at + SHINGLES_AT_ONCE].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist()))
        hashes = np.array([xxh64_intdigest(x, SEED) for x in shingles], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int32")
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id and ``fingerprint`` (64 bits as a signed long) of every whole text."""

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, shingle_words) for x in batch.column(1).to_pylist()], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["id", "fingerprint"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(batches_of, f"id {kind}, fingerprint long")


def gray_rank(bits: Column) -> Column:
    """Position of a bit pattern in Gray order, where neighbours differ in one bit."""
    return reduce(lambda x, n: x.bitwiseXOR(F.shiftrightunsigned(x, n)), (1, 2, 4, 8, 16, 32), bits)


def part_masks(parts: int) -> list[int]:
    """For every choice of two of so many parts of 64 bits, the bits of both, as signed longs."""
    edges = [64 * n // parts for n in range(parts + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).view("i8")) for a, b in combinations(masks, 2)]


class GrayIndex:
    """Fingerprints in order of bucket and Gray rank, under nodes that hold what the fingerprints below share."""

    def __init__(self, bits: np.ndarray, bucket: np.ndarray):
        #: By level from the fingerprints up: all bits set below, any bit set below, first child, children.
        bits, one = bits.view("u8"), np.ones(len(bits), "int64")
        self.levels = [(bits, bits, np.arange(len(bits)), one)]
        while True:
            first = np.nonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))[0]
            within = np.arange(len(bucket)) - np.repeat(first, np.diff([*first, len(bucket)]))
            if not within.any():
                break
            heads = np.nonzero(within % FAN_OUT == 0)[0]
            every, some = self.levels[-1][:2]
            self.levels.append((np.bitwise_and.reduceat(every, heads), np.bitwise_or.reduceat(some, heads), heads,
                                np.diff([*heads, len(bucket)])))
            bucket = bucket[heads]

    def near_pairs(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of all pairs of one bucket with at most so many differing bits, in bounded portions."""
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        waiting = [(top, roots, roots)]
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                yield a, b
                continue
            _, _, first, children = self.levels[level]
            sizes = children[a] * children[b]
            if len(a) > 1 and sizes.sum() > PAIRS_AT_ONCE:
                half = len(a) // 2
                waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            pair = np.repeat(np.arange(len(a)), sizes)
            within = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            x = first[a][pair] + within // children[b][pair]
            y = first[b][pair] + within % children[b][pair]
            every, some = self.levels[level - 1][:2]
            shared = ~((every[x] ^ some[x]) | (every[y] ^ some[y]))
            keep = (x < y) | ((x == y) & (level > 1))
            keep &= np.bitwise_count((every[x] ^ every[y]) & shared) <= most
            waiting.append((level - 1, x[keep], y[keep]))


def linked(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` positions, the smallest one that the pairs connect it to."""
    root = np.arange(size)
    for a, b in pairs:
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def near_links(distinct: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Edges ``(a, b)`` that connect all of the distinct ``fingerprint`` values within ``most`` bits of each other.

    Within a bucket each fingerprint is linked to one other of its group at
    most.  Buckets of over ``BUCKET_ROWS`` are split in portions and every two
    portions are searched together, each pair in a task of its own.
    """
    masks = F.array(*[F.lit(x) for x in part_masks(most + 2)])
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("value"))
    large = keyed.groupBy("choice", "value").count().where(F.col("count") > BUCKET_ROWS).select(
        "choice", "value", F.ceil(2 * F.col("count") / BUCKET_ROWS).cast("int").alias("portions"))
    portions = F.coalesce("portions", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), portions).cast("int")
    dealt = (
        keyed.join(large, ["choice", "value"], "left")
        .select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), portions - 1)).alias("other"))
        .select("fingerprint", F.xxhash64("choice", "value", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"))
        .repartition("bucket")
        .sortWithinPartitions("bucket", gray_rank(F.col("fingerprint")))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bits, bucket in whole_buckets(batches):
            alone = np.ones(len(bits), bool)
            alone[1:] &= bucket[1:] != bucket[:-1]
            alone[:-1] &= bucket[1:] != bucket[:-1]
            bits, bucket = bits[~alone], bucket[~alone]
            if len(bits):
                root = linked(len(bits), GrayIndex(bits, bucket).near_pairs(most))
                moved = root != np.arange(len(root))
                yield pa.RecordBatch.from_arrays([pa.array(bits[moved]), pa.array(bits[root[moved]])], names=["a", "b"])

    return dealt.mapInArrow(search, "a long, b long")


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted rows in portions of about ``ROWS_AT_ONCE`` that never cut a bucket."""
    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.array([batch.column(0).to_numpy(), batch.column(1).to_numpy()]))
        if sum(x.shape[1] for x in held) >= ROWS_AT_ONCE:
            rows = np.concatenate(held, axis=1)
            cut = int(np.argmax(rows[1] == rows[1, -1]))  # the last bucket may go on
            if cut:
                yield rows[0, :cut], rows[1, :cut]
            held = [rows[:, cut:]]
    if held:
        yield tuple(np.concatenate(held, axis=1))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """One row per document: the id, ``fingerprint`` and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``most``
    bits; ``component_id`` is the smallest id that links lead to.  Texts without
    words (also null ones) have fingerprint 0 and are linked like any other.
    Repeated rows stay; null ids never name a component that has another id.
    """
    marked = staged(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    group = components(near_links(distinct, most))
    grouped = distinct.join(group, distinct["fingerprint"] == group["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
