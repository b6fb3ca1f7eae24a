"""Dropping common lines, against a plain computation."""

from __future__ import annotations

import string

import pytest

from orderlens.llm import line_dedup

COLUMNS = "doc_id long, text string, line string, n_lines string, at int"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
TEXTS = [
    (4, "A common LINE here\nits own line of text\n\nshort\nÉté à la plage"),
    (2, "\ta common line HERE \r\nshort\nété à la plage\nA common line here"),
    (3, "a common line here"),
    (5, None), (6, ""), (7, "\n\n"), (None, "a common line here\nonly without an id"), (None, "only without an id"),
    (8, "twice in one text\ntwice in one text"), (9, "\n".join(f"line number {n}" for n in range(3000))), (10, "line number 7\nx"),
    (10, "line number 7\nx"), (11, "zero\x00byte in line\nzero\x00byte in line 2"), (12, "zero\x00byte in line"),
]


def expected(rows, least_documents=2):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders = {}
    for n, (doc_id, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), {})[n] = float("inf") if doc_id is None else doc_id
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        own = float("inf") if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < least_documents or min(holders[key(x)].values()) == own]
        yield doc_id or 0, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("most_common", [1, 10_000])
@pytest.mark.parametrize("least_documents", [2, 3])
def test_matches_plain_computation(spark, monkeypatch, most_common, least_documents):
    """With all lines joined by shuffle and with all of them looked up by broadcast."""
    monkeypatch.setattr(line_dedup, "MOST_COMMON", most_common)
    table = spark.createDataFrame([(*row, "clash", "clash", 1) for row in TEXTS], COLUMNS)
    found = line_dedup.without_common_lines(table, least_documents=least_documents)
    assert found.columns == ["doc_id", "text", "line", "at", "n_lines", "n_dropped"]
    rows = sorted((row["doc_id"] or 0, row["text"], row["n_lines"], row["n_dropped"]) for row in found.collect())
    assert rows == sorted(expected(TEXTS, least_documents))


def test_no_documents(spark):
    assert line_dedup.without_common_lines(spark.createDataFrame([], COLUMNS)).count() == 0
