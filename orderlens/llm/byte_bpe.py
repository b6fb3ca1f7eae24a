"""Byte-level BPE encoding that works out each distinct word once.

Texts are split into words where byte-level tokenizers also part them, so that
each word holds whole pre-tokens.  Documents are taken in blocks: a block's distinct words are exploded with their positions
in the block's word list and shuffled by word, so that all blocks' copies of a
word meet and are encoded once; the token ids then go back to the blocks, packed
into a few rows, and the documents are put together by position.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What such tokenizers take for white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters, other visible characters and white space; no match of ``SPLIT`` crosses the border of two of these words.
WORDS = re.compile(rf" ?[^\W\d_]++(?!\d)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
BLOCK_CHARS = 16_000_000
DOCUMENTS_AT_ONCE = 256
WORDS_AT_ONCE = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: base64 bytes and an id per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def packed(numbers: np.ndarray) -> bytes:
    """Numbers of up to 32 bits, compressed by byte, since high bytes are mostly zero."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u4").view("u1").reshape(-1, 4).T).tobytes())


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), "u1").reshape(4, -1).T).view("<u4").ravel()


def by_block(found: list[tuple[pa.Array, pa.Array, pa.Array]]) -> pa.RecordBatch:
    """A row per block with its words' positions, in order, their numbers of tokens, and the tokens."""
    block, position, ids = (pa.concat_arrays(x) for x in zip(*found))
    block, position = block.to_numpy(), position.to_numpy()
    order = np.lexsort((position, block))
    block, position, ids = block[order], position[order], ids.take(pa.array(order))
    borders = np.frombuffer(ids.buffers()[1], "<i4", len(ids) + 1, 4 * ids.offset)
    tokens = np.frombuffer(ids.buffers()[2], "<u4", int(borders[-1]) // 4)
    ends = np.nonzero(np.concatenate([block[1:] != block[:-1], [True]]))[0] + 1
    rows = [(packed(np.diff(position[a:b], prepend=0)), packed(np.diff(borders[a : b + 1]) // 4), packed(tokens[borders[a] // 4 : borders[b] // 4]))
            for a, b in zip([0, *ends[:-1]], ends)]
    return pa.RecordBatch.from_arrays([pa.array(block[ends - 1]), *(pa.array(x, pa.binary()) for x in zip(*rows))], names=["block", "positions", "counts", "ids"])


def numbered() -> dict[str, int]:
    """A dictionary that numbers words in the order in which they are first looked up."""
    known: defaultdict[str, int] = defaultdict()
    known.default_factory = known.__len__
    return known


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray, dict[str, int] | None]]:
    """Documents in portions: their block, ids, numbers of words, and all words as positions in the block's word list.

    The word list comes with the last portion of a block, else None.
    """
    block, known = TaskContext.get().partitionId() << 32, numbered()
    chars, held = 0, None
    for batch in batches:
        for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            if held:
                yield (*held, known if chars >= BLOCK_CHARS else None)
                if chars >= BLOCK_CHARS:
                    known, chars, block = numbered(), 0, block + 1
            some = batch.slice(at, DOCUMENTS_AT_ONCE)
            texts = [text or "" for text in some.column(1).to_pylist()]
            words = [WORDS.findall(text) for text in texts]
            positions = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), "<u4")
            held = block, some.column(0), np.fromiter(map(len, words), "i4", len(words)), positions
            chars += sum(map(len, texts))
    if held:
        yield (*held, known)


def encode(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``token_ids`` (array of int) of every whole text, without special tokens.

    Null and empty texts have no tokens; repeated rows stay.  The documents are
    read twice, so they must come from stored tables or another source that gives
    the same rows in the same order again.
    """
    context = documents.sparkSession.sparkContext
    ranks = context.broadcast(read_ranks(ranks_path))  # fixed by the vocabulary file
    texts = documents.select(id_column, text_column)

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _, _, known in blocks(batches):
            if known:
                words = list(known)
                for at in range(0, len(words), 50_000):
                    some = words[at : at + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), block)), pa.array(np.arange(at, at + len(some), dtype="int32")), pa.array(some)],
                        names=["block", "position", "word"])

    def encode_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        last, last_ids = None, b""
        found, size = [], 0
        for batch in batches:
            coded = batch.column(2).dictionary_encode()
            words = coded.dictionary.to_pylist()
            ids = [last_ids if word == last else np.array(encoding.encode_ordinary(word), "<i4").tobytes() for word in words]
            last, last_ids = words[-1], ids[-1]
            found.append((batch.column(0), batch.column(1), pa.array(ids, pa.binary()).take(coded.indices)))
            size += batch.num_rows
            if size >= WORDS_AT_ONCE:
                yield by_block(found)
                found, size = [], 0
        if found:
            yield by_block(found)

    def layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, sizes, positions, _ in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.ListArray.from_arrays([0, len(ids)], ids), pa.array([sizes], pa.list_(pa.int32())),
                 pa.array([packed(positions)], pa.binary())], names=["block", "ids", "sizes", "positions"])

    def assemble(portions: pa.Table, words: pa.Table) -> Iterator[pa.RecordBatch] | pa.Table:
        parts = [[unpacked(x) for x in words[name].to_pylist()] for name in ("positions", "counts", "ids")]
        at, found, tokens = (np.concatenate([np.zeros(0, "<u4"), *x]) for x in ([np.cumsum(x) for x in parts[0]], *parts[1:]))
        tokens, found = tokens.view("<i4"), found.astype("int64")
        counts, firsts = np.zeros(len(at), "int64"), np.zeros(len(at), "int64")
        counts[at], firsts[at] = found, np.cumsum(found) - found
        tables = []
        for ids, sizes, places in zip(portions["ids"], portions["sizes"], portions["positions"].to_pylist()):
            positions = unpacked(places)
            if len(positions) and int(positions.max()) >= len(at):
                raise RuntimeError("the documents changed between two readings; write them to a table first")
            of_word = counts[positions]
            ends = np.cumsum(of_word)
            flat = tokens[np.arange(int(of_word.sum())) + np.repeat(firsts[positions] - (ends - of_word), of_word)]
            upto = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])]
            tables.append(pa.table({"id": ids.values, "token_ids": pa.ListArray.from_arrays(pa.array(upto.astype("int32")), pa.array(flat))}))
        return pa.concat_tables(tables)

    kind = documents.schema[id_column].dataType.simpleString()
    encoded = (
        texts.mapInArrow(words_of, "block long, position int, word string")
        .repartition("word").sortWithinPartitions("word")
        .mapInArrow(encode_once, "block long, positions binary, counts binary, ids binary")
    )
    laid_out = texts.mapInArrow(layouts, f"block long, ids array<{kind}>, sizes array<int>, positions binary")
    return (
        laid_out.groupBy("block").cogroup(encoded.groupBy("block"))
        .applyInArrow(assemble, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_column)
    )


def decode(encoded: DataFrame, ranks_path: str, ids_column: str = "token_ids", column: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its token ids stand for.

    The table of the tokens' bytes has one row per vocabulary entry and is joined
    in every task.  Null ids give null bytes, and ids outside the vocabulary are
    an error.
    """
    table = encoded.sparkSession.sparkContext.broadcast(
        [token for token, _ in sorted(read_ranks(ranks_path).items(), key=lambda x: x[1])])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.fromiter(map(len, table.value), "int64", len(table.value))
        firsts, content = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(table.value), "u1")
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                some = batch.slice(at, DOCUMENTS_AT_ONCE)
                decoded = []
                for ids in some.column(ids_column):
                    if ids.values is None:
                        decoded.append(None)
                        continue
                    ids = ids.values.to_numpy()
                    of_token = sizes[ids]
                    shift = np.repeat(firsts[ids] - (np.cumsum(of_token) - of_token), of_token)
                    decoded.append(content[np.arange(len(shift)) + shift].tobytes())
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(decoded, pa.binary())], names=[*some.schema.names, column])

    encoded = encoded.drop(column)
    return encoded.mapInArrow(joined, StructType([*encoded.schema, StructField(column, BinaryType())]))
