"""Dropping lines that stand in many documents, such as menus, notices and footers.

Lines are compared without white space at their ends and with A-Z lower-cased,
by two 64-bit hashes.  The hashes of all lines are written once; documents are
counted per hash, and the documents get back only the positions of the lines they lose.
The most common lines are few, so they are looked up by broadcast: no task
gathers all copies of one line.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.columns import computed_once
from orderlens.llm.staging import staged

WHITE_SPACE = " \t\n\x0b\f\r"
#: Shorter lines, such as list marks and single words, always stay.
LEAST_CHARS = 10
#: Lines of fewer documents stay.
LEAST_DOCUMENTS = 2
#: Lines with more than this part of all copies are looked up by broadcast; there can't be more of them.
MOST_COMMON = 10_000


def line_key(line: Column) -> Column:
    """The form in which lines are compared."""
    ends_cut = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(ends_cut) == F.char_length(ends_cut)
    return F.when(ascii_only, F.lower(ends_cut)).otherwise(F.translate(ends_cut, string.ascii_uppercase, string.ascii_lowercase))


def _hashed(line: Column, least_chars: int) -> Column:
    """Two hashes of a line's key; null where the line is too short to be dropped."""
    key = line_key(line)
    return F.when(F.char_length(key) >= least_chars, F.struct(F.xxhash64(F.lit(1), key).alias("a"), F.xxhash64(F.lit(2), key).alias("b")))


def dropped_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``id``, ``version`` and ``dropped`` (positions of lines) of the ``(id, version, text)`` that lose lines."""
    lines = staged(documents.select("id", "version", F.transform(F.split("text", "\n"), lambda x: _hashed(x, least_chars)).alias("lines")), "line-hashes")
    copies = (
        lines.select("id", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line"))
        .groupBy("line").agg(F.count("*").alias("documents"), F.min("id").alias("first"))
        .where(F.col("documents") >= least_documents)
    )
    copies = staged(copies, "repeated-lines")
    total = copies.agg(F.sum("documents")).first()[0] or 0
    often = F.col("documents") > total / MOST_COMMON
    common = F.broadcast(copies.where(often))
    places = lines.select("id", "version", F.posexplode("lines").alias("at", "line")).where("line is not null")
    found = places.join(common, "line").unionByName(places.join(common, "line", "left_anti").join(copies.where(~often), "line"))
    later = ~F.col("id").eqNullSafe(F.col("first"))
    return found.where(later).groupBy("id", "version").agg(F.collect_set("at").alias("dropped"))


def without_common_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         least_documents: int = LEAST_DOCUMENTS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``documents`` without the lines that at least ``least_documents`` of them hold.

    The document with the smallest id keeps such lines, all its copies of them
    included.  Adds ``n_lines`` (before) and ``n_dropped``; earlier columns of these names
    are replaced.  Null texts count as empty, and an empty text is one empty line.  Each row counts as a
    document; rows with the same id keep or lose a line together.  A null id is
    larger than any other, and lines found under null ids alone stay.
    """
    kept = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    texts = documents.select(F.struct(*kept).alias("row"), F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = computed_once(texts, ["row", "id", "text"], version=F.xxhash64("text"))
    gone = dropped_lines(texts, least_documents, least_chars).toDF("gone_id", "gone_version", "dropped")
    same = F.col("id").eqNullSafe(F.col("gone_id")) & (F.col("version") == F.col("gone_version"))
    found = computed_once(texts.join(gone, same, "left"), ["row", "text", "dropped"], lines=F.split("text", "\n"))
    others = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    shorter = F.array_join(F.transform(others, lambda at: F.get("lines", at)), "\n")
    text = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(shorter)
    return found.select(*[text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in kept],
                        F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
