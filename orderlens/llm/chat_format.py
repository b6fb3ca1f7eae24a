"""Chat conversations as training text with a loss mask over its tokens.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  The three
markers are tokens of their own, so that no token crosses the border of a text.
Whole conversations are rendered and encoded once, with the place of each token
in the text; the mask comes from finding the spans of the assistant's texts
among the sorted token places by binary search.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
PART_CHARS = 1_000_000
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escaped(text: str) -> str:
    r"""``text`` with one more backslash inside every ``<|``, ``<\|``, ``<\\|`` and so on, so that it holds no marker."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of some turns, and the spans of the learned role's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, text = f"{START}{escaped(role)}{SEPARATOR}", escaped(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return "".join(parts), spans


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span; tokens and spans are in order."""
    first, last = np.array(spans, "int64").reshape(-1, 2).T
    edges = np.zeros(len(starts) + 1, "int64")
    np.add.at(edges, np.searchsorted(ends, first, "right"), 1)
    np.add.at(edges, np.searchsorted(starts, last, "left"), -1)
    return np.cumsum(edges[:-1]) > 0


def read_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of rendered turns."""
    return [(unescaped(role), unescaped(said)) for role, said in _TURN.findall(text)]


def read_learned(text: str, starts: list[int], ends: list[int], in_loss: list[bool]) -> list[str]:
    """The stretches of text under the loss mask, as they were before rendering."""
    stretches: list[list[int]] = []
    for start, end, learned in zip(starts, ends, in_loss):
        if learned:
            if stretches and start <= stretches[-1][1]:
                stretches[-1][1] = end
            else:
                stretches.append([start, end])
    return [unescaped(text[start:end]) for start, end in stretches]


def chat_tokenizer(tokenizer_json: str):
    """A byte-level tokenizer that knows the markers and gives the place of every character, spaces included."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Formatted conversations: ``conv_id``, ``part``, ``text``, ``token_ids``, ``starts``, ``ends`` and ``in_loss``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are in
    order of ``turn``, then role and text; null turns come first, null roles and
    texts count as empty, repeated rows are turns of their own, and rows without
    a conversation id form one conversation.  A conversation is one row unless
    it is longer than a million characters: then it goes on in further parts,
    numbered in order and cut between turns, where tokens end anyway.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = turns.sparkSession.sparkContext.broadcast(file.read())
    order = ["conv_id", "turn", "role", "text"]

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(vocabulary.value)
        part = TaskContext.get().partitionId() << 32
        for conversation, said in whole_conversations(batches):
            text, spans = render(said)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            starts, ends = np.array(encoded.offsets, "int32").reshape(-1, 2).T
            part += 1
            values = conversation, part, text, encoded.ids, starts, ends, loss_mask(starts, ends, spans)
            yield pa.RecordBatch.from_arrays([pa.array([x], field.type) for x, field in zip(values, arrow)], schema=arrow)

    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, part long, text string, token_ids array<int>, starts array<int>, ends array<int>, in_loss array<boolean>"
    numbers = pa.list_(pa.int32())
    arrow = pa.schema([
        ("conv_id", {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())), ("part", pa.int64()),
        ("text", pa.string()), ("token_ids", numbers), ("starts", numbers), ("ends", numbers), ("in_loss", pa.list_(pa.bool_()))])
    # Ranges of the full order, so that a conversation with very many turns is dealt over several tasks.
    return turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(formatted, schema)


def whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list[tuple[str, str]]]]:
    """Each conversation's id and turns from sorted rows, in parts of about ``PART_CHARS``."""
    current, said, size = None, [], 0
    for batch in batches:
        for conversation, role, text in zip(*(batch.column(n).to_pylist() for n in (0, 2, 3))):
            if said and (conversation != current or size >= PART_CHARS):
                yield current, said
                said, size = [], 0
            current = conversation
            said.append((role or "", text or ""))
            size += len(text or "")
    if said:
        yield current, said


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their text, tokens and mask.

    Per conversation: ``n_turns``; ``turns_sha256`` over role, newline, text and
    newline of each turn; ``loss_chars`` and ``loss_sha256`` over the text under
    the loss mask; and ``formatted_chars``.  Parts are hashed as they pass, so
    that no conversation has to fit in memory.
    """

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: list | None = None

        def row() -> pa.RecordBatch:
            values = state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(values, arrow)], schema=arrow)

        for batch in batches:
            arrow = pa.schema([("conv_id", batch.schema.field(0).type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                               ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            for conversation, text, *tokens in zip(*(batch.column(n).to_pylist() for n in (0, 2, 3, 4, 5))):
                if state is None or state[0] != conversation:
                    if state is not None:
                        yield row()
                    state = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns, learned = read_turns(text), "".join(read_learned(text, *tokens))
                state[1] += len(turns)
                state[2].update("".join(f"{role}\n{said}\n" for role, said in turns).encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += len(text)
        if state is not None:
            yield row()

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (
        formatted.select("conv_id", "part", "text", "starts", "ends", "in_loss")
        .repartition("conv_id").sortWithinPartitions("conv_id", "part")
        .mapInArrow(read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
