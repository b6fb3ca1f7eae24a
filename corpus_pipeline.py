"""A corpus from raw documents to packed training sequences.

``run(spark, folder)`` takes the table ``documents`` of a data folder through
``STAGES``.  Each stage's result is written and read again as the next one's
input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import packing, repeats, secrets, simhash, toxicity
from orderlens.llm.columns import unused
from orderlens.llm.queries import tokenizer_file
from orderlens.llm.staging import staged
from orderlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity classifier does not reject; null and empty texts stay."""
    classifier = toxicity.learn(docs, read_table(spark, folder, "labels"))
    score = unused("_toxic", docs)
    return toxicity.with_score(docs, classifier, column=score).where(F.col(score) < 0.5).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, one document: the first by id, those without an id last.

    Ids may be null or repeated, so each row gets a number in this order, in the
    new column ``row``, by which the stages tell rows apart.  An earlier column of this name goes.
    """
    docs = docs.drop("row")
    at = unused("_at", docs)
    ordered = docs.withColumn(at, F.monotonically_increasing_id()).orderBy(F.asc_nulls_last("doc_id"), at).drop(at)
    numbered = staged(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    found = simhash.near_duplicates(numbered, "row").where("row = component_id").select("row")
    return numbered.join(found, "row", "left_semi").select(*docs.columns, "row")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that stand in an earlier ``row``; a character that loses a byte goes."""
    shorter = unused("_shorter", docs)
    valid = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\uFFFD"), F.lit(""))
    kept = repeats.without_repeats(docs, "row").select("row", F.coalesce(F.try_validate_utf8("kept"), valid).alias(shorter))
    return _with_text(docs.join(kept, "row"), F.col(shorter), docs)


def mark_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts with a mark in place of each credential."""
    return _with_text(secrets.without_secrets(docs), F.col("text"), docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in pieces, and the place of each piece in the training sequences."""
    return packing.pack(packing.tokenize(docs, tokenizer_file("word_bpe_49k.json")))


def _with_text(changed: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return changed.select(*[new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mark_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
