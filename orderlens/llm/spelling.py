"""Grouping spelling variants: each rare word is led to the common word that it differs from by one letter.

Two words that differ by one inserted, deleted or replaced letter share the first
or the last half of either, so words are dealt to shards by these halves.  A shard
keeps an FM-index of its words with a delimiter between them.  The search takes a word's
last half from the end, letter by letter, and narrows the range of suffix ranks that
start with what it has read; then it reads the other half with one error allowed.
Words written backwards take the same way for the first half.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.staging import staged

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word is a variant of another that is so many times as frequent.
TIMES = 5
SHARD_WORDS = 50_000
BLOCK_WORDS = 5_000
COUNTED_AT_ONCE = 500_000
#: In Latin-1, letters with A-Z lower-cased and spaces for all else.
_LETTERS = bytes(n if n >= 0xC0 or chr(n) in "abcdefghijklmnopqrstuvwxyz" else n + 32 if 65 <= n <= 90 else 32 for n in range(256))


def word_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, its occurrences, for all runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF).

    A-Z are lower-cased.  Null texts hold no words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            words = pa.array([x.decode("latin-1") for x in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update((text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split(b" "))
                del counts[b""]
                if len(counts) >= COUNTED_AT_ONCE:
                    yield flushed()
                    counts.clear()
        yield flushed()

    found = documents.select(F.col(text_column).alias("text")).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """An FM-index of distinct words: ranges of suffix ranks are extended letter by letter to the left.

    ``words`` are sorted.  The text is a delimiter, then each word with one after
    it; delimiters are smaller than letters and rank by position.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join(["\0", *(x + "\0" for x in words)]).encode("utf-32-le"), "<u4")
        self.letters = np.unique(text)
        codes = np.searchsorted(self.letters, text)
        self.size = len(codes)
        ranks = np.where(codes == 0, np.cumsum(codes == 0), len(words) + 1 + codes)
        width = 1
        while True:  # ranks by the first `width` letters
            following = np.concatenate([ranks[width:], np.zeros(min(width, self.size), "i8")])
            keys = ranks * (2 * self.size + len(self.letters)) + following
            order = np.argsort(keys, kind="stable")
            ranks = np.empty(self.size, "i8")
            ranks[order] = np.cumsum(np.concatenate([[1], np.diff(keys[order]) > 0]))
            if ranks[order[-1]] == self.size:
                break
            width *= 2
        self.before = np.sort(codes[order - 1] * self.size + np.arange(self.size))
        self.delimiters = len(words) + 1

    def extended(self, codes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """The ranges of ranks after a letter is put before what each stands for."""
        return np.searchsorted(self.before, codes * self.size + ranges)

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places in ``words`` and in the index, of words one error apart that share the first one's last half."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        codes = np.searchsorted(self.letters, text)
        codes[~np.isin(text, self.letters)] = len(self.letters)  # stands before no suffix
        sizes = np.array([len(x) for x in words], "i8")
        starts = np.cumsum(sizes) - sizes
        asked, left = np.arange(len(words)), sizes.copy()
        ranges = np.tile(np.array([[0], [self.delimiters]]), len(words))  # words end with a delimiter
        while (more := left > sizes - sizes // 2).any():
            left[more] -= 1
            ranges[:, more] = self.extended(codes[starts[asked[more]] + left[more]], ranges[:, more])
        letters = np.arange(1, len(self.letters))
        branches = []
        while len(asked):
            wide = [np.repeat(x, len(letters), axis=-1) for x in (asked, left, ranges)]
            added = np.tile(letters, len(asked))
            inner = self.extended(added, wide[2])
            some = inner[0] < inner[1]
            branches.append((wide[0][some], wide[1][some], inner[:, some]))  # a letter more than the word has
            open_ = left > 0
            other = some & (wide[1] > 0) & (added != codes[starts[wide[0]] + wide[1] - 1])
            branches.append((wide[0][other], wide[1][other] - 1, inner[:, other]))  # another letter
            asked, left, ranges = asked[open_], left[open_] - 1, ranges[:, open_]
            branches.append((asked, left, ranges))  # a letter less
            ranges = self.extended(codes[starts[asked] + left], ranges)
            some = ranges[0] < ranges[1]
            asked, left, ranges = asked[some], left[some], ranges[:, some]
        asked, left, ranges = (np.concatenate(x, axis=-1) for x in zip(*branches))
        while (more := left > 0).any():
            left[more] -= 1
            ranges[:, more] = self.extended(codes[starts[asked[more]] + left[more]], ranges[:, more])
            some = ranges[0] < ranges[1]
            asked, left, ranges = asked[some], left[some], ranges[:, some]
        found = self.extended(np.zeros(len(asked), "i8"), ranges)
        some = found[0] < found[1]
        # The first suffix has the last delimiter before it, so words count from 1.
        pairs = np.unique(asked[some] * self.size + found[0, some] - 1)
        return pairs // self.size, pairs % self.size


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within a shard."""
    held: tuple[dict[str, int], ...] = {}, {}
    asking: tuple[set[str], ...] = set(), set()
    for batch in batches:
        for word, n, backwards, holds, asks in zip(*[batch.column(c).to_pylist() for c in ("spelt", "n", "backwards", "held", "asks")]):
            if holds:
                held[backwards][word] = n
            if asks:
                asking[backwards].add(word)
    for backwards, (counts, asked) in enumerate(zip(held, map(sorted, asking))):
        if not counts or not asked:
            continue
        words = sorted(counts)
        index = WordIndex(words)
        step = -1 if backwards else 1
        for start in range(0, len(asked), BLOCK_WORDS):
            block = asked[start : start + BLOCK_WORDS]
            of, near = index.near(block)
            found = [words[x] for x in near.tolist()]
            yield pa.RecordBatch.from_pydict({
                "word": pa.array([block[x][::step] for x in of.tolist()], pa.string()),
                "near": pa.array([x[::step] for x in found], pa.string()),
                "near_n": pa.array([counts[x] for x in found], pa.int64())})


def near_words(vocabulary: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of words in ``(word, n)`` that differ by one letter, both ways.

    A half that more than ``shard_words`` words share is split over shards, each
    of which is asked for all words with that half.
    """
    size = F.char_length("spelt")
    halves = (
        vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
        .select("n", "backwards", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("spelt"))
        .select("*", F.explode(F.array_distinct(F.transform(F.array(size - 1, size, size + 1), lambda x: F.floor(x / 2).cast("int")))).alias("letters"))
        .select("spelt", "n", "backwards", F.right("spelt", F.col("letters")).alias("half"), (F.col("letters") == F.floor(size / 2)).alias("asks"))
    )
    parts = halves.groupBy("backwards", "half").agg(F.ceil(F.count("*") / shard_words).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("spelt"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = (
        halves.join(parts, ["backwards", "half"], "left").withColumn("own", own)
        .withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).otherwise(F.array("own"))))
        .select("spelt", "n", "backwards", "half", "asks", "part", (F.col("part") == F.col("own")).alias("held"))
    )
    shards = max(1, -(-5 * vocabulary.count() // shard_words))
    return dealt.repartition(shards, "backwards", "half", "part").mapInArrow(_search, "word string, near string, near_n long").distinct()


def variants(counts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, times: int = TIMES) -> DataFrame:
    """The words of ``(word, n)`` with the word that each is a variant of.

    Words with fewer letters or occurrences take no part.  ``n_near`` counts the
    words that differ by one letter.  ``form`` is the most frequent of them, the
    smallest of equally frequent ones, if it is at least ``times`` as frequent as the word;
    ``form_n`` is its count.  ``root`` is where forms lead in the end: the word itself if it has none.
    """
    vocabulary = staged(counts.where((F.char_length("word") >= least_letters) & (F.col("n") >= least_count)).select("word", "n"), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    frequent = F.col("form_n") >= times * F.col("n")
    found = staged(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")), "variants")
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the steps taken, and each step multiplies the count
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
