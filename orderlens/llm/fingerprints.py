"""Fingerprints of documents that add up over their paragraphs.

Each paragraph (line) is hashed to a wide vector and a document's fingerprint is
the sum of these vectors, every number modulo a power of two.  The order of paragraphs
does not matter, and a paragraph is put in or taken out by adding or subtracting
its own fingerprint.  The first numbers hash the paragraph as a whole and tell
whether two documents are equal; the others count the set bits in the hashes of
its word pairs and tell how alike two documents are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import computed_once

WHOLE_BITS = 32
#: No text has so many word pairs that a count outgrows this.
COUNT_BITS = 32
WHOLE_HASHES = 2
#: Two counts share one sum.
_FIELDS = (0, 32)


def _low(number: Column, bits: int) -> Column:
    return number.bitwiseAND(F.lit((1 << bits) - 1))


def fingerprints(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with ``fingerprint`` in place of the text: arrays ``whole``, ``bits`` and the number ``pairs``.

    Null texts count as empty.  Repeated rows stay; an earlier column named
    ``fingerprint`` is replaced.
    """
    kept = [c for c in documents.columns if c not in (text_column, "fingerprint")]
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*(kept or [F.lit(0)])).alias("others"),
                             F.coalesce(text_column, F.lit("")).alias("text"))
    hashes = F.transform(F.split("text", "\n"), lambda x: F.struct(*[F.xxhash64(F.lit(n), x).alias(f"h{n}") for n in range(WHOLE_HASHES)]))

    def total(n: int, half: Callable[[Column], Column]) -> Column:
        return F.aggregate("hashes", F.lit(0).cast("long"), lambda sum_, x: _low(sum_ + half(x[f"h{n}"]), WHOLE_BITS))

    halves = (lambda x: _low(x, WHOLE_BITS), lambda x: F.shiftrightunsigned(x, WHOLE_BITS))
    # Line ends become words, so that a paragraph has the same pairs wherever it stands.
    words = F.split(F.concat(F.lit("\n "), F.replace("text", F.lit("\n"), F.lit(" \n ")), F.lit(" \n")), " ")
    found = computed_once(texts, ["row", "others"], hashes=hashes, words=words)
    found = computed_once(
        found, ["row", "others"], whole=F.array(*[total(n, half) for n in range(WHOLE_HASHES) for half in halves]),
        word_pairs=F.arrays_zip(F.col("words").alias("first"), F.slice("words", F.lit(2), F.size("words")).alias("second")))
    pairs = found.select("row", "others", "whole", F.explode("word_pairs").alias("pair")).where("pair.second is not null").select(
        "row", "others", "whole", F.xxhash64("pair.first", "pair.second").alias("hash"))
    fields = F.lit(sum(1 << field for field in _FIELDS))
    summed = pairs.groupBy("row", "others", "whole").agg(
        F.count("*").alias("pairs"),
        *[F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(fields)).alias(f"count{bit}") for bit in range(COUNT_BITS)])
    fingerprint = F.struct(
        "whole",
        F.array(*[_low(F.shiftrightunsigned(f"count{bit}", field), COUNT_BITS) for bit in range(COUNT_BITS) for field in _FIELDS]).alias("bits"),
        "pairs")
    return summed.select(*[F.col("others")[c].alias(c) for c in kept], fingerprint.alias("fingerprint"))


def _combined(a: Column, b: Column, sign: int) -> Column:
    def each(bits: int):
        return lambda x, y: _low(x + sign * y, bits)

    return F.struct(F.zip_with(a["whole"], b["whole"], each(WHOLE_BITS)).alias("whole"),
                    F.zip_with(a["bits"], b["bits"], each(COUNT_BITS)).alias("bits"), (a["pairs"] + sign * b["pairs"]).alias("pairs"))


def inserted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint after paragraphs, given by theirs, are added anywhere."""
    return _combined(fingerprint, paragraphs, 1)


def deleted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint after paragraphs, given by theirs, are taken out."""
    return _combined(fingerprint, paragraphs, -1)


def text_of(fingerprint: Column) -> Column:
    """The part that tells equality, as hexadecimal text."""
    return F.lower(F.array_join(F.transform(fingerprint["whole"], lambda x: F.lpad(F.hex(x), WHOLE_BITS // 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two documents are by their fingerprints, 0 to 1: the cosine between their word pairs, estimated."""

    def product(x: Column, y: Column) -> Column:
        def centred(fingerprint: Column) -> Column:
            return F.transform(fingerprint["bits"], lambda n: 2.0 * n - fingerprint["pairs"])

        return F.aggregate(F.zip_with(centred(x), centred(y), lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    lengths = F.sqrt(product(a, a) * product(b, b))
    cosine = F.when(lengths > 0, product(a, b) / lengths).otherwise(F.lit(0.0))
    return F.when(a["whole"] == b["whole"], F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))
