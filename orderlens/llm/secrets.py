"""Finding credentials in text.

Named patterns find assignments of credentials, access key ids and long
hexadecimal strings.  Beside them, a window slides over every candidate string
(a long run of key characters), once for each character class it is made of, and
marks where the Shannon entropy of the window is that of random characters.
Keys in the URL-safe alphabet, with - and _, are marked as a whole if they also
change between small letters, capitals and digits as names and titles don't.
Strings on an allow list are left alone by the entropy search.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
LEAST_ASSIGNED = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")
PATTERN_KINDS = ("assign", "access", "hex")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
#: Character classes, with the least bits per character of a window that counts as random.
CLASSES = {
    "random_hex": (re.compile(rf"(?=[a-fA-F]*[0-9])[0-9a-fA-F]{{{WINDOW},}}"), 3.0),
    "random_base64": (re.compile(rf"[A-Za-z0-9+/]{{{WINDOW},}}"), 3.9),
}
#: Keys with - or _: their alphabet, least bits, and the changes of character class within a window's length that tell them from names.
URL_SAFE = re.compile(rf"[A-Za-z0-9_-]{{{WINDOW},}}")
URL_SAFE_BITS = 3.6
CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
LEAST_CHANGES = 4
#: Candidates that hold one of these are examples, digests with a name, or encoded files rather than credentials.
ALLOWED = re.compile(
    r"example|placeholder|changeme|sample|dummy|xxxx|0123456789|abcdefghij|sha(?:1|256|512)-|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-",
    re.IGNORECASE)
KINDS = (*PATTERN_KINDS, "random_url_safe", *CLASSES)

#: n * log2(n), by which a window's entropy follows from the counts of its characters.
_WEIGHTS = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]


def random_spans(text: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Where windows of ``text`` reach ``least_bits`` per character; overlapping windows are merged."""
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for at, character in enumerate(text):
        n = counts.get(character, 0)
        total += _WEIGHTS[n + 1] - _WEIGHTS[n]
        counts[character] = n + 1
        first = at + 1 - WINDOW
        if first > 0:
            n = counts[text[first - 1]]
            total += _WEIGHTS[n - 1] - _WEIGHTS[n]
            counts[text[first - 1]] = n - 1
        if first >= 0 and math.log2(WINDOW) - total / WINDOW >= least_bits:
            if first > end:
                if end > 0:
                    yield start, end
                start = first
            end = at + 1
    if end > 0:
        yield start, end


def is_url_safe_key(string: str) -> bool:
    """Whether a run of the URL-safe alphabet holds - or _ and looks random."""
    if "-" not in string and "_" not in string:
        return False
    changes = [m.start() for m in CHANGE.finditer(string)]
    close = any(b - a < WINDOW for a, b in zip(changes, changes[LEAST_CHANGES - 1 :]))
    return close and any(True for _ in random_spans(string, URL_SAFE_BITS))


class Covered:
    """Spans found so far, none of which lies in another; tells whether one of them covers a stretch."""

    def __init__(self, spans: list[tuple[int, int, str]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end, _ in sorted(spans, key=lambda span: (span[0], -span[1])):
            if not self.ends or end > self.ends[-1]:
                self.starts.append(start)
                self.ends.append(end)

    def __call__(self, start: int, end: int) -> bool:
        at = bisect_right(self.starts, start)
        return at > 0 and self.ends[at - 1] >= end

    def add(self, start: int, end: int) -> None:
        """Take in a span that none covers; those that it covers go."""
        first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
        self.starts[first : max(first, last)] = [start]
        self.ends[first : max(first, last)] = [end]


def find(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` in code points, by start and then by kind in the order of ``KINDS``."""
    spans = [(*m.span(), "assign") for m in ASSIGNMENT.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEXADECIMAL.finditer(text)]
    inside = Covered(spans)
    for candidate in CANDIDATE.finditer(text):
        string = candidate[0]
        if ALLOWED.search(string) or string.isalpha():
            continue
        for run in URL_SAFE.finditer(string):
            start, end = (x + candidate.start() for x in run.span())
            if is_url_safe_key(run[0]) and not inside(start, end):
                inside.add(start, end)
                spans.append((start, end, "random_url_safe"))
        for kind, (of_class, least_bits) in CLASSES.items():
            for run in of_class.finditer(string):
                for start, end in random_spans(run[0], least_bits):
                    start, end = (x + candidate.start() + run.start() for x in (start, end))
                    if not inside(start, end):
                        inside.add(start, end)
                        spans.append((start, end, kind))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def redacted(text: str, spans: list[tuple[int, int, str]], mark: str = "[secret]") -> str:
    """``text`` with ``mark`` in place of every stretch that spans cover; ``spans`` are in order of their starts."""
    parts, upto = [], 0
    for start, end, _ in spans:
        if start >= upto:
            parts += [text[upto:start], mark]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


def with_secrets(documents: DataFrame, text_column: str = "text", column: str = "secrets") -> DataFrame:
    """``documents`` with an array of the spans found in each whole text: kind, start and end in code points.

    Null and empty texts have none.  All rows and other columns stay; an earlier
    column of the same name is replaced.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [{"kind": kind, "start": start, "end": end} for start, end, kind in find(text or "")]
                for text in batch.column(text_column).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, SPANS)], names=[*batch.schema.names, column])

    documents = documents.drop(column)
    schema = StructType([*documents.schema, StructField(column, ArrayType(SPAN))])
    return documents.mapInArrow(scan, schema)


def without_secrets(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """``documents`` with a mark in place of each secret; null texts stay null and all else stays as it is."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            texts = [text and redacted(text, find(text)) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(clean, documents.schema)
