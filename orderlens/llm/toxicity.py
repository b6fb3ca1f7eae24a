"""Scoring texts for toxicity by weak supervision.

Many voters look at a text: a list of abusive words, word stems that labelled
texts suggest, and patterns of how people shout.  The given labels
are one voter more.  A generative label model estimates from the votes how
accurate each voter is and which of them move together, and gives every text of
the sample the probability of being toxic.  On these a
linear classifier over hashed word stems is trained, which then scores all texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Most labelled texts to learn from.
SAMPLE_ROWS = 10_000
ABUSIVE = "idiot moron stupid loser scum trash worthless pathetic disgusting clown dumb filthy bastard bitch asshole retard".split()
PATTERNS = [re.compile(r"!{3,}"), re.compile(r"\b(?:shut up|go to hell|drop dead|kill yourself)\b", re.IGNORECASE)]
STEMS = (4, 5, 6)
BUCKETS = 1 << 18
SUGGESTED = 96
LEAST_TEXTS = 5
CORRELATED = 0.3
#: How often a label is expected to say toxic of toxic and of other texts, and how much this counts beside what the votes show.
LABELS_RIGHT = 0.95, 0.01
EXPECTED_SHARE = 0.2
#: The stems that vote and that the classifier weighs are those whose number of toxic texts is so many standard deviations from chance.
TELLING = 9.0
ROUNDS = 25
STEPS = 150
KNOWN_WORDS = 400_000
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    return set(_WORD.findall((text or "").lower()))


@lru_cache(maxsize=100_000)
def stems(word: str) -> list[int]:
    """The buckets of a word's stems."""
    return [zlib.crc32(f"{size}{word[:size]}".encode()) % BUCKETS for size in STEMS if len(word) >= size]


def features(text: str | None) -> tuple[list[int], list[int]]:
    """What a text is learnt from: the stems of its distinct words, and 1 or 0 for each of ``PATTERNS``."""
    return [x for word in sorted(words(text)) for x in stems(word)], [int(bool(x.search(text or ""))) for x in PATTERNS]


def beyond_chance(columns: np.ndarray, toxic: np.ndarray, share: float) -> np.ndarray:
    """Per bucket, how many standard deviations its toxic texts lie above what ``share`` of its texts would be."""
    texts = np.bincount(columns, minlength=BUCKETS)
    spread = np.sqrt(np.maximum(texts, 1) * share * (1 - share)) + 1e-9
    return np.where(texts >= LEAST_TEXTS, (np.bincount(columns, toxic, BUCKETS) - share * texts) / spread, 0)


def vote(rows: np.ndarray, columns: np.ndarray, by_pattern: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """A column of votes, 0 or 1, per voter, from the ``columns`` (stems) that each of the ``rows`` (texts) has.

    Stems suggested by the labels vote beside the fixed voters; the labels come last.
    """
    strength = beyond_chance(columns, labels[rows], float(labels.mean()))
    suggested = [int(x) for x in np.argsort(-strength, kind="stable")[:SUGGESTED] if strength[x] > TELLING]
    voters = sorted({*suggested, *(stems(word)[-1] for word in ABUSIVE)})
    voter = np.full(BUCKETS, -1)
    voter[voters] = np.arange(len(voters))
    by_stem = np.zeros((len(labels), len(voters)))
    votes = voter[columns] >= 0
    by_stem[rows[votes], voter[columns[votes]]] = 1
    return np.column_stack([by_stem, by_pattern, labels > 0])


def posterior_labels(votes: np.ndarray) -> np.ndarray:
    """The probability of each text being toxic, by a label model fitted to the votes; it starts from the last voter's.

    The model estimates how often each voter votes on toxic and on other texts,
    the last one's rates from a first guess.  All but the last vote for toxic
    or abstain, which says nothing.
    Voters that still move together once the label is known share one weight.
    """
    probability, share = np.where(votes[:, -1] > 0, 0.9, 0.03), min(max(votes[:, -1].mean(), 0.001), 0.999)
    for _ in range(ROUNDS):
        on_toxic = (probability @ votes + 0.1) / (probability.sum() + 1)
        on_other = ((1 - probability) @ votes + 0.01) / ((1 - probability).sum() + 1)
        for rates, guess in zip((on_toxic, on_other), LABELS_RIGHT):
            rates[-1] = (rates[-1] + EXPECTED_SHARE * guess) / (1 + EXPECTED_SHARE)
        expected = np.outer(probability, on_toxic) + np.outer(1 - probability, on_other)
        rest = votes - expected
        spread = np.sqrt((rest * rest).sum(axis=0)) + 1e-9
        weight = 1 / np.maximum(1, (np.abs(rest.T @ rest / np.outer(spread, spread)) > CORRELATED).sum(axis=0))
        weight[-1] = 1  # the labels hold the meaning of "toxic" in place
        yes, no = np.log(on_toxic / on_other), np.log((1 - on_toxic) / (1 - on_other))
        odds = np.log(share / (1 - share)) + votes @ (yes * weight) + (1 - votes[:, -1]) * no[-1]
        probability = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return probability


@dataclass
class Classifier:
    """Log odds of a text: the bias and the weights of the stems of its distinct words."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[str | None], known: dict[str, float]) -> np.ndarray:
        """Probabilities; ``known`` keeps the weights of words between calls."""
        found = [words(text) for text in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        for word in set().union(*found):
            if word not in known:
                known[word] = float(self.weights[stems(word)].sum())
        odds = np.array([sum(map(known.__getitem__, x)) for x in found]) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(found: list[tuple[list[int], list[int]]], labels: np.ndarray) -> Classifier:
    """A classifier trained on the posterior labels of texts, given by their ``features``."""
    if not found:
        return Classifier(np.zeros(BUCKETS, "f4"), -3.0)
    listed, by_pattern = [np.array(x, "i4") for x, _ in found], np.array([x for _, x in found], "f8")
    rows, columns = np.repeat(np.arange(len(listed), dtype="i4"), [len(x) for x in listed]), np.concatenate(listed)
    target = posterior_labels(vote(rows, columns, by_pattern, labels))
    telling = (np.abs(beyond_chance(columns, target[rows], float(target.mean()))) > TELLING)[columns]
    rows, columns = rows[telling], columns[telling]
    weights, bias, seen, seen_bias = np.zeros(BUCKETS), -3.0, np.full(BUCKETS, 1e-6), 1e-6
    for _ in range(STEPS):  # gradient steps scaled by the size of earlier gradients
        odds = np.bincount(rows, weights[columns], len(listed)) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target) / len(listed)
        slope = np.bincount(columns, error[rows], BUCKETS) + 1e-6 * weights
        seen, seen_bias = seen + slope**2, seen_bias + error.sum() ** 2
        weights, bias = weights - 0.1 * slope / np.sqrt(seen), bias - 0.1 * error.sum() / np.sqrt(seen_bias)
    return Classifier(weights.astype("f4"), float(bias))


def held_out(id_column: str) -> Column:
    """Whether a row is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def learn(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> Classifier:
    """Learn from labelled documents that are not held out, ``SAMPLE_ROWS`` at most, picked by a hash of their ids.

    Rows with a null id or label take no part.  Without labelled rows every text
    gets the same low score.
    """
    labelled = labels.select(id_column, F.col(label_column).alias("_label")).dropna().where(~held_out(id_column))
    picked = labelled.orderBy(F.xxhash64(id_column), "_label").limit(SAMPLE_ROWS)
    rows = documents.select(id_column, F.col(text_column).alias("_text")).join(F.broadcast(picked), id_column)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in found], pa.list_(pa.int32())), pa.array([x for _, x in found], pa.list_(pa.int32())), batch.column(1)],
                names=["stems", "patterns", "toxic"])

    sample = rows.select("_text", (F.col("_label") > 0).cast("int").alias("_label")).mapInArrow(
        described, "stems array<int>, patterns array<int>, toxic int").toArrow()
    found = sorted(zip(*(sample[x].to_pylist() for x in ("stems", "patterns", "toxic"))))
    return fit([(x, y) for x, y, _ in found], np.array([label for *_, label in found], "i8"))


def with_score(documents: DataFrame, classifier: Classifier, text_column: str = "text", column: str = "score") -> DataFrame:
    """``documents`` with the probability of each whole text being toxic.

    Null texts count as empty and get a score too.  All rows stay; an earlier
    column of the same name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)  # one weight per bucket

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                scores = shared.value.score(some.column(text_column).to_pylist(), known)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(scores)], names=[*some.schema.names, column])

    documents = documents.drop(column)
    return documents.mapInArrow(scored, StructType([*documents.schema, StructField(column, DoubleType())]))
