"""Packing tokenized documents into fixed-length training sequences.

``tokenize`` cuts documents into pieces of at most ``capacity`` tokens and
``pack`` places the pieces in as few sequences as it can, by a grouping genetic
algorithm.  Pieces are dealt at random into blocks of bounded size.  Several
islands evolve packings of each block: a child takes over whole well-filled
sequences of one parent, keeps the sequences of the other parent that share no
piece with them, and places the displaced pieces where they fit best.  Between
epochs each island's best packing migrates to its neighbour, through a shuffle.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import unused
from orderlens.llm.staging import staged

CAPACITY = 2048
END_OF_DOCUMENT = 0
BLOCK_PIECES = 16_000
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 8
POPULATION = 4
INJECTED_SHARE = 0.08
KNOWN_WORDS = 500_000
DOCUMENTS_AT_ONCE = 3_000


class WordEncoder:
    """Token ids of texts.

    For tokenizers that drop white space, lower-case letters and never join
    letters and punctuation: each distinct word is encoded once and remembered,
    up to about ``KNOWN_WORDS`` words.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each text has; null texts have none."""
        spaced = pc.replace_substring(pc.ascii_lower(texts.fill_null("")), "\n", " ")
        split = pc.split_pattern(pc.replace_substring_regex(spaced, r"([a-z])([.,:;!?])", r"\1 \2"), " ")
        coded = split.flatten().dictionary_encode()
        words, word = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = [x for x in words if x not in self.known]
        for at in range(0, len(new), 20_000):
            some = new[at : at + 20_000]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, (array("I", x.ids).tobytes() for x in encoded)))
        ids = [self.known[x] for x in words]
        sizes = np.fromiter(map(len, ids), "i8", len(ids)) // 4
        of_word = sizes[word]
        ends = np.concatenate([[0], np.cumsum(of_word)])
        shift = np.repeat((np.cumsum(sizes) - sizes)[word] - ends[:-1], of_word)
        tokens = np.frombuffer(b"".join(ids), "<u4")[np.arange(len(shift)) + shift]
        words_before = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return tokens, np.diff(ends[words_before])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of a worker process, which keeps the words it knows from task to task."""
    return WordEncoder(tokenizer_json)


def tokenize(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
             capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: the id, ``piece`` (from 0), ``start``, ``length`` and ``ids``.

    A document is its tokens and a closing token 0; only documents longer than
    ``capacity`` are cut.  ``ids`` holds little-endian unsigned 32-bit token ids.
    A null or empty text is the closing token alone; repeated rows each give
    their own pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    id_field = documents.schema[id_column]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary.value)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                some = batch.slice(at, DOCUMENTS_AT_ONCE)
                tokens, sizes = encoder.encode(some.column(1))
                tokens = np.insert(tokens, np.cumsum(sizes), END_OF_DOCUMENT)
                sizes = sizes + 1
                cuts = -(-sizes // capacity)
                row = np.repeat(np.arange(len(cuts)), cuts)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                lengths = np.minimum(sizes[row] - piece * capacity, capacity)
                borders = np.concatenate([[0], 4 * np.cumsum(lengths)]).astype("i4")
                ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(borders), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row)), pa.array(piece.astype("i4")), pa.array(piece * capacity), pa.array(lengths), ids],
                    names=["id", "piece", "start", "length", "ids"],
                )

    schema = f"id {id_field.dataType.simpleString()}, piece int, start long, length long, ids binary"
    return documents.select(id_column, text_column).mapInArrow(pieces, schema).withColumnRenamed("id", id_column)


def best_fit(plan: np.ndarray, items: np.ndarray, lengths: np.ndarray, free: np.ndarray, capacity: int) -> np.ndarray:
    """Place ``items``, in this order, each where the least space stays free; new sequences open as needed."""
    open_at: dict[int, list[int]] = {}
    for sequence in np.nonzero(free)[0].tolist():
        open_at.setdefault(int(free[sequence]), []).append(sequence)
    spaces = sum(1 << space for space in open_at)  # bit s: some sequence has s free
    following, placed = len(free), []
    for length in lengths[items].tolist():
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequences = open_at[space]
            sequence = sequences.pop()
            if not sequences:
                spaces ^= 1 << space
        else:
            space, sequence, following = capacity, following, following + 1
        placed.append(sequence)
        if left := space - length:
            sequences = open_at.setdefault(left, [])
            if not sequences:
                spaces |= 1 << left
            sequences.append(sequence)
    plan[items] = placed
    return plan


def crossover(giver: np.ndarray, taker: np.ndarray, lengths: np.ndarray, capacity: int,
              rng: np.random.Generator) -> np.ndarray:
    """``taker`` with whole well-filled sequences of ``giver`` injected."""
    fill = np.bincount(giver, lengths)
    chosen = (fill >= np.median(fill)) & (rng.random(len(fill)) < INJECTED_SHARE)
    injected = chosen[giver]
    hit = np.bincount(taker[injected], minlength=taker.max() + 1) > 0  # these hold a piece twice
    displaced = np.nonzero(hit[taker] & ~injected)[0]
    child = np.where(injected, giver + len(hit), taker)
    child[displaced] = -1
    settled = np.nonzero(child >= 0)[0]
    _, child[settled] = np.unique(child[settled], return_inverse=True)
    free = capacity - np.bincount(child[settled], lengths[settled]).astype("int64")
    return best_fit(child, displaced, lengths, free, capacity)


def quality(plan: np.ndarray, lengths: np.ndarray) -> tuple[int, float]:
    """Smaller is better: the number of sequences, then how evenly filled they are."""
    fill = np.bincount(plan, lengths)
    return len(fill), -float(fill @ fill)


def evolve(lengths: np.ndarray, plans: list[np.ndarray], capacity: int, seed: list[int]) -> list[np.ndarray]:
    """Run one island for an epoch; ``lengths`` are in decreasing order.  The best plan comes first."""
    rng, least = np.random.default_rng(seed), -(-int(lengths.sum()) // capacity)
    empty = np.zeros(0, "int64")
    while len(plans) < POPULATION:
        order = np.argsort(-lengths * (1 + 0.1 * len(plans) * rng.random(len(lengths))), kind="stable")
        plans = [*plans, best_fit(np.zeros(len(lengths), "int64"), order, lengths, empty, capacity)]
    ranked = sorted(((quality(plan, lengths), n, plan) for n, plan in enumerate(plans)), key=lambda x: x[:2])
    for n in range(GENERATIONS):
        if ranked[0][0][0] == least:
            break  # no packing has fewer sequences
        giver, taker = rng.permutation(len(ranked))[:2]
        child = crossover(ranked[giver][2], ranked[taker][2], lengths, capacity, rng)
        ranked = sorted([*ranked, (quality(child, lengths), len(plans) + n, child)], key=lambda x: x[:2])[:POPULATION]
    return [plan for _, _, plan in ranked]


def pack(pieces: DataFrame, length_column: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece lies.

    The pieces of a sequence follow each other without gaps from offset 0 and
    hold at most ``capacity`` tokens.  Lengths must lie between 1 and
    ``capacity``.  All other columns are kept (earlier ones named
    ``sequence_id`` or ``offset`` are replaced); repeated rows are placed one by
    one.  An empty table gives an empty table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    number = unused("_piece", pieces)
    pieces = staged(pieces.withColumn(number, F.monotonically_increasing_id()), "pieces")
    blocks = max(1, -(-pieces.count() // BLOCK_PIECES))
    sizes = pieces.select(F.col(number).alias("_piece"), F.col(length_column).cast("long").alias("_length"),
                          F.pmod(F.xxhash64(number), F.lit(blocks)).alias("_block"))

    def epoch(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in groups:
            for row in rows.itertuples(index=False):
                lengths = np.repeat([x["length"] for x in row.sizes], [x["count"] for x in row.sizes])
                plans = [np.frombuffer(x, "<i4").astype("int64") for x in row.plans]
                plans = evolve(lengths, plans, capacity, [row.block, row.island, row.epoch])
                yield pd.DataFrame({
                    "block": row.block, "island": row.island, "epoch": row.epoch + 1, "sizes": [row.sizes],
                    "plans": [[x.astype("<i4").tobytes() for x in plans]], "sequences": int(plans[0].max()) + 1,
                })

    state = "block long, island int, epoch int, sizes array<struct<length:long,count:long>>, plans array<binary>"
    counts = sizes.groupBy("_block", "_length").count()
    entry = F.struct(F.col("_length").alias("length"), F.col("count"))
    islands = (
        counts.groupBy(F.col("_block").alias("block"))
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("sizes"))  # a block has at most `capacity` lengths
        .select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.lit(0).alias("epoch"),
                "sizes", F.array().cast("array<binary>").alias("plans"))
        .repartition("block", "island")
    )
    for n in range(EPOCHS):
        islands = islands.mapInPandas(epoch, f"{state}, sequences long")
        if n < EPOCHS - 1:
            elite = islands.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), "epoch", "sizes",
                                   F.slice("plans", 1, 1).alias("plans"))
            islands = (
                islands.drop("sequences").unionByName(elite).groupBy("block", "island")
                .agg(F.first("epoch").alias("epoch"), F.first("sizes").alias("sizes"),
                     F.flatten(F.collect_list("plans")).alias("plans"))
            )
            islands = staged(islands, "packing-islands")
    best = islands.groupBy(F.col("block").alias("_block")).agg(F.min_by(F.col("plans")[0], "sequences").alias("_plan"))

    def place(rows: pd.DataFrame, plan: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_length", "_piece"], ascending=[False, True])
        rows["_sequence"] = np.frombuffer(plan["_plan"].iloc[0], "<i4").astype("int64")
        rows["_offset"] = rows.groupby("_sequence")["_length"].cumsum() - rows["_length"]
        rows["_sequence"] = rows["_sequence"] * blocks + rows["_block"]
        return rows[["_piece", "_sequence", "_offset"]]

    places = sizes.groupBy("_block").cogroup(best.groupBy("_block")).applyInPandas(
        place, "_piece long, _sequence long, _offset long")
    return pieces.join(places.toDF(number, "sequence_id", "offset"), number).drop(number)
