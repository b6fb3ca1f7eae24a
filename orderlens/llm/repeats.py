"""Removing passages that also stand earlier in a corpus, byte for byte.

A string of ``LEAST`` bytes is looked for where its anchor is: the piece of
``ANCHOR`` bytes in it with the smallest hash, which is the same in every copy.
The strings that share an anchor form one stretch of text.  Stretches whose
anchor occurs once hold nothing that repeats.  Of the others, equal copies are
folded, and shards of them, each with all the stretches of its anchors, get a
suffix array by induced sorting.  Neighbours in it with a common prefix of
``LEAST`` bytes are copies, of which the earliest stays.  Where more than
``HOT`` different stretches share an anchor, as around a common sentence, no task
takes them all: their strings are counted one by one, by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.staging import staged

LEAST = 100
ANCHOR = 32
SHARD_BYTES = 3_000_000
BYTES_AT_ONCE = 400_000
#: Most stretches of one anchor for a suffix array; one document of so many shows which anchors have more.
HOT = 10_000
SAMPLED = 32
#: End of the text and end of a stretch; the bytes of the text follow.
END, BORDER, FIRST_BYTE = 0, 1, 2
#: Masks of the first places of four, by their number.
_PLACES = np.array([(1 << 16 * n) - 1 for n in range(4)], "u8")


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (a power of two) from every position."""
    hashes, width = (data.astype("u8") + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < size:
        hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[width:]
        width *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (size - width)], values[size - width :]) if size > width else values


def stretches(text: bytes) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, start and length of the stretches of a text, in order."""
    if len(text) < LEAST:
        return (np.zeros(0, "i8"),) * 4
    data = np.frombuffer(text, "u1")
    hashes = rolling_hashes(data, ANCHOR)
    places = np.arange(len(hashes), dtype="u8")
    place_bits = np.uint64(max(1, len(hashes).bit_length()))
    smallest = sliding_minimum(((hashes >> place_bits) << place_bits) | places, LEAST - ANCHOR + 1)
    anchors = (smallest & ((np.uint64(1) << place_bits) - np.uint64(1))).astype("i8")  # of the string from each start
    starts = np.nonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))[0]
    lengths = np.diff([*starts, len(anchors)]) + LEAST - 1
    anchor = hashes[anchors[starts]]
    ends = starts + lengths
    # A stretch is under 200 bytes, and these six pieces cover it.
    content = anchor + lengths.astype("u8")
    for place in (starts, starts + 32, starts + 64, ends - 96, ends - 64, ends - 32):
        content = (content ^ (content >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + hashes[place]
    return anchor.view("i8"), content.view("i8"), starts, lengths


def later_copies(content: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which stretches have an equal one at an earlier place (id, start) among these."""
    later = np.zeros(len(content), bool)
    order = np.argsort(content)
    same = content[order[1:]] == content[order[:-1]]
    some = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    some = some[np.lexsort((starts[some], ids[some], content[some]))]
    runs = np.nonzero(np.concatenate([[True], content[some[1:]] != content[some[:-1]]]))[0] if len(some) else some
    first = np.repeat(some[runs], np.diff([*runs, len(some)]))
    later[some] = (ids[some] != ids[first]) | (starts[some] != starts[first])
    return later


def string_hashes(stretch: bytes) -> np.ndarray:
    """A hash of each string of ``LEAST`` bytes in a stretch."""
    pieces = rolling_hashes(np.frombuffer(stretch, "u1"), ANCHOR)
    count = len(stretch) - LEAST + 1
    hashes = np.zeros(count, "u8")
    for at in (0, 32, 64, LEAST - ANCHOR):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + pieces[at : at + count]
    return hashes.view("i8")


def common_prefixes(words: np.ndarray, a: np.ndarray, b: np.ndarray, least: np.ndarray | int) -> np.ndarray:
    """Whether the texts from positions ``a`` and ``b`` agree in their first ``least`` places.

    ``words`` holds the four places from each position.
    """
    agree, left = np.zeros(len(a), bool), np.arange(len(a))
    least = np.broadcast_to(least, len(a))
    at = 0
    while len(left):
        missing = least[left] - at
        differ = words[a[left] + at] ^ words[b[left] + at]
        same = np.where(missing < 4, differ & _PLACES[np.minimum(missing, 3)], differ) == 0
        agree[left[same & (missing <= 4)]] = True
        left = left[same & (missing > 4)]
        at += 4
    return agree


def induced(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Suffixes in order, induced from leftmost-smaller ones in order.

    ``smaller`` marks suffixes that are smaller than their successor.  A bucket
    holds the suffixes with one first symbol.  The larger suffixes before those
    already placed are placed from the smallest bucket up, then the smaller ones
    from the largest bucket down.
    """
    symbols = int(text.max()) + 1
    borders = np.searchsorted(text[seeds], np.arange(symbols + 1))

    def before(suffixes: np.ndarray, kind: bool, into: list[list[np.ndarray]], own: int) -> np.ndarray:
        """Deal the suffixes one place earlier, if of the right kind, to their buckets; return those of this one."""
        earlier = suffixes[suffixes > 0] - 1
        earlier = earlier[smaller[earlier] == kind]
        first = text[earlier]
        order = np.argsort(first, kind="stable")
        earlier, first = earlier[order], first[order]
        ends = np.searchsorted(first, np.arange(symbols + 1))
        for symbol in np.nonzero(np.diff(ends))[0].tolist():
            if symbol != own:
                into[symbol].append(earlier[ends[symbol] : ends[symbol + 1]])
        return earlier[ends[own] : ends[own + 1]]

    def filled(start: list[np.ndarray], kind: bool, into: list[list[np.ndarray]], own: int) -> np.ndarray:
        waves = [np.concatenate([np.zeros(0, "i8"), *start])]
        while len(waves[-1]):
            waves.append(before(waves[-1], kind, into, own))
        return np.concatenate(waves)

    larger_in: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    larger = []
    for symbol in range(symbols):
        larger.append(filled(larger_in[symbol], False, larger_in, symbol))
        before(seeds[borders[symbol] : borders[symbol + 1]], False, larger_in, symbol)
    smaller_in: list[list[np.ndarray]] = [[] for _ in range(symbols)]
    smaller_in[END].append(np.array([len(text) - 1]))
    order = []
    for symbol in reversed(range(symbols)):
        last = filled(smaller_in[symbol], True, smaller_in, symbol)
        before(larger[symbol][::-1], True, smaller_in, symbol)
        order += [last, larger[symbol][::-1]]
    return np.concatenate(order)[::-1]


def ordered(names: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes of ``names`` by their first ``depth`` names: those of pairs, pairs of pairs and so on."""
    if depth <= 1 or int(names.max()) + 1 == len(names):
        return names
    step = 1
    while step < depth and int(names.max()) + 1 < len(names):
        following = np.concatenate([names[step:] + 1, np.zeros(min(step, len(names)), "i8")])
        _, names = np.unique(names * (len(names) + 1) + following, return_inverse=True)
        step *= 2
    return names


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` ordered by their first ``depth`` symbols at least.  The text ends with ``END``."""
    changes = np.nonzero(text[1:] != text[:-1])[0]
    rising = text[changes] < text[changes + 1]
    smaller = np.ones(len(text), bool)  # within equal symbols as at their end
    smaller[: changes[-1] + 1] = np.repeat(rising, np.diff([-1, *changes]))
    leftmost = np.nonzero(smaller[1:] & ~smaller[:-1])[0] + 1
    by_symbol = leftmost[np.argsort(text[leftmost], kind="stable")]
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    by_substring = induced(text, smaller, by_symbol)
    by_substring = by_substring[is_leftmost[by_substring]]
    number = np.zeros(len(text), "i8")
    number[leftmost] = np.arange(len(leftmost))
    lengths = np.diff([*leftmost, len(text)]) + 1
    own = lengths[number[by_substring]]
    same = own[1:] == own[:-1]
    same[same] = common_prefixes(words, by_substring[1:][same], by_substring[:-1][same], own[1:][same])
    names = np.zeros(len(leftmost), "i8")
    names[number[by_substring]] = np.cumsum(np.concatenate([[0], ~same]))
    return induced(text, smaller, leftmost[np.argsort(ordered(names, depth), kind="stable")])


def repeated_starts(texts: list[bytes]) -> np.ndarray:
    """Where strings of ``LEAST`` bytes start that also start earlier, as positions in the texts each followed by one place."""
    joined = np.frombuffer(b"\0".join([*texts, b"\0"]), "u1").astype("i2") + FIRST_BYTE
    ends = np.cumsum([len(x) + 1 for x in texts]) - 1
    joined[ends], joined[-1] = BORDER, END
    padded = np.concatenate([joined, np.zeros(8, "i2")]).astype("u8")
    words = padded[:-3] | (padded[1:-2] << np.uint64(16)) | (padded[2:-1] << np.uint64(32)) | (padded[3:] << np.uint64(48))
    order = suffix_array(joined, words, LEAST)
    before = np.full(len(joined), -1)
    before[order[1:]] = order[:-1]
    whole = np.zeros(len(joined) + 1, "i8")  # strings of LEAST bytes that no border cuts
    for end, text in zip(ends.tolist(), texts):
        whole[end - len(text)] += 1
        whole[end - LEAST + 1] -= 1
    starts = np.nonzero(np.cumsum(whole[:-1]) > 0)[0]
    shares = np.zeros(len(joined), bool)  # permuted common prefixes: in the order of the text
    shares[starts] = (before[starts] >= 0) & common_prefixes(words, starts, np.maximum(before[starts], 0), LEAST)
    groups = np.cumsum(~shares[order])
    earliest = np.minimum.reduceat(order, np.nonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))[0])
    repeated = order[earliest[groups - groups[0]] < order]
    return np.sort(repeated)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``end`` of stretches of bytes in ``documents`` (id, text) that repeat earlier ones."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            held, size = [], 0
            for row, text in enumerate(batch.column(1).to_pylist()):
                found = stretches((text or "").encode())
                held.append((np.full(len(found[0]), row), *found))
                size += len(text or "")
                if size >= 20 * BYTES_AT_ONCE or row == batch.num_rows - 1:
                    rows, anchor, content, start, length = map(np.concatenate, zip(*held))
                    of_row = ids.take(pa.array(rows))
                    copy = later_copies(content, of_row.to_numpy(), start)
                    part = np.where(copy, content + start + of_row.to_numpy(), np.where(np.isin(anchor, common), content, 0))
                    yield pa.RecordBatch.from_arrays([of_row, *map(pa.array, (anchor, content, start, length, copy, part))],
                                                     names=["id", "anchor", "content", "start", "length", "copy", "part"])
                    held, size = [], 0

    # Known copies, and the stretches of common anchors, are spread over tasks by ``part``.
    schema = "id long, anchor long, content long, start long, length long, copy boolean, part long"
    common = np.zeros(0, "i8")
    sample = documents.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).mapInArrow(find, schema)
    common = sample.where("not copy").groupBy("anchor").count().where(F.col("count") > HOT / SAMPLED).toArrow()["anchor"].to_numpy()
    of_content = Window.partitionBy("anchor", "part", "content").orderBy("id", "start")
    of_anchor = Window.partitionBy("anchor", "part")
    shared = staged(
        documents.mapInArrow(find, schema)
        .select("*", F.rank().over(of_content).alias("rank"), F.row_number().over(of_content).alias("number"))
        .select("*", (F.min("content").over(of_anchor) != F.max("content").over(of_anchor)).alias("several"))
        .select("id", "anchor", "start", "length", (F.col("copy") | (F.col("rank") > 1)).alias("copy"),
                ((F.col("number") == 1) & (F.col("several") | (F.col("part") != 0))).alias("first"))
        .where("copy or first"), "shared-stretches")
    copies = shared.where("copy").select("id", "start", (F.col("start") + F.col("length")).alias("end"))
    firsts = shared.where("not copy")
    hot = staged(firsts.groupBy("anchor").count().where(F.col("count") > HOT).select("anchor"), "hot-anchors")

    def listed(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "length")).alias("wanted"))
        return documents.dropna(subset=["text"]).join(wanted, "id").mapInArrow(cut, "anchor long, id long, start long, bytes binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                rows = [(anchor, doc, start, text[start : start + length])
                        for doc, text, listed in zip(some.column(0).to_pylist(), map(str.encode, some.column(1).to_pylist()), some.column(2).to_pylist())
                        for anchor, start, length in map(dict.values, listed)]
                anchors, docs, starts, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int64()), pa.array(texts, pa.binary())],
                    names=["anchor", "id", "start", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_anchors(batches):
            shard = shard.sort_by([("id", "ascending"), ("start", "ascending")])
            places = np.array([shard["id"].to_numpy(), shard["start"].to_numpy()])
            shard = shard.filter(pa.array(np.concatenate([[True], (places[:, 1:] != places[:, :-1]).any(axis=0)])))  # repeated rows
            texts = shard["bytes"].to_pylist()
            firsts = np.cumsum([0, *(len(x) + 1 for x in texts)])
            repeated = repeated_starts(texts)
            runs = np.nonzero(np.concatenate([[True], np.diff(repeated) > 1]))[0] if len(repeated) else np.zeros(0, "i8")
            lengths = np.diff([*runs, len(repeated)])
            row = np.searchsorted(firsts, repeated[runs], "right") - 1
            start = shard["start"].to_numpy()[row] + repeated[runs] - firsts[row]
            yield pa.RecordBatch.from_arrays(
                [shard["id"].combine_chunks().take(pa.array(row)), pa.array(start), pa.array(start + lengths + LEAST - 1)], names=["id", "start", "end"])

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                hashes = [string_hashes(x) for x in some.column(3).to_pylist()]
                row = np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])
                start = np.concatenate([np.arange(len(x)) for x in hashes]) + some.column(2).to_numpy()[row]
                anchor, doc, stretch = (some.column(n).take(pa.array(row)) for n in range(3))
                yield pa.RecordBatch.from_arrays([anchor, pa.array(np.concatenate(hashes)), doc, stretch, pa.array(start)],
                                                 names=["anchor", "string", "id", "stretch", "start"])

    found = copies
    if not hot.isEmpty():
        each = staged(listed(firsts.join(F.broadcast(hot), "anchor", "left_semi"))
                      .mapInArrow(strings, "anchor long, string long, id long, stretch long, start long"), "strings-of-hot-anchors")
        place = F.struct("id", "start")
        earliest = each.groupBy("anchor", "string").agg(F.min(place).alias("earliest"), F.count("*").alias("times")).where("times > 1")
        # The strings of a stretch overlap, so those that repeat cover one span.
        found = found.union(
            each.join(earliest, ["anchor", "string"]).where(place != F.col("earliest"))
            .groupBy("id", "stretch").agg(F.min("start").alias("start"), (F.max("start") + LEAST).alias("end")).drop("stretch"))
        firsts = firsts.join(F.broadcast(hot), "anchor", "left_anti")
    return found.union(
        listed(firsts).repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "id long, start long, end long"))


def whole_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted stretches in shards of about ``SHARD_BYTES`` that never part the stretches of an anchor."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) >= SHARD_BYTES:
            anchors = batch.column(0).to_numpy()
            cut = int(np.argmax(anchors == anchors[-1]))
            if cut:
                yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
                held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the bytes of earlier passages: the id, ``n_bytes``, ``removed`` and ``kept``.

    A byte goes if a string of 100 bytes covers it that also starts earlier: in a
    document with a smaller id, or before in the same one.  ``removed`` lists the
    longest runs of such bytes (start, end) and ``kept`` holds the bytes that
    stay.  Ids are whole numbers, a null one smaller than any.  Rows that repeat
    a row, id included, are one document and all keep the same.  Null and empty
    texts stay empty.
    """
    rows = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63))).alias("id"), F.col(text_column).alias("text"),
                            F.col(id_column).isNull().alias("unnamed"))
    texts = rows.select("id", "text")
    spans = repeated_spans(texts).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    runs = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            for text, spans_ in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                text, merged = (text or "").encode(), []
                for start, end in sorted((x["start"], x["end"]) for x in spans_ or ()):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(end, merged[-1][1])
                    else:
                        merged.append([start, end])
                borders = [0, *(x for run in merged for x in run), len(text)]
                sizes.append(len(text))
                removed.append([{"start": start, "end": end} for start, end in merged])
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(removed, runs), pa.array(kept, pa.binary())],
                names=["id", "unnamed", "n_bytes", "removed", "kept"])

    joined = rows.join(spans, "id", "left").select("id", "text", "unnamed", "spans")
    schema = "id long, unnamed boolean, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return joined.mapInArrow(remove, schema).select(
        F.when(~F.col("unnamed"), F.col("id")).alias(id_column), "n_bytes", "removed", "kept")
