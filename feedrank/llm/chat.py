r"""Conversations as training text, with a grammar that reads them back.

    <s>[INST] user
    What is a shuffle? [/INST]Moving rows between tasks.</s>

A turn of the assistant is its text and ``</s>``; any other turn is an
instruction headed by its role.  Loss is taken on the assistant's texts.

A text may itself hold such marks.  Each turn is rendered as it is and parsed
again; if role or text come back changed, conflicting content is escaped (a
backslash after the first character of every mark, one more where there are
some already) and the turn is parsed once more.  What is written has therefore
always been read back identically.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrank.session import ship_package

ANSWERING = "assistant"
_OPEN, _CLOSE, _END = "<s>[INST] ", " [/INST]", "</s>"
_MARK = re.compile(r"([<\[])(\\*)(?=/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=/?s>|/?INST\])")


def _plain(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """Role and text of every turn, and where an answer's text begins and ends
    (equal places for other turns)."""
    at = 0
    while at < len(formatted):
        if formatted.startswith(_OPEN, at):
            line = formatted.index("\n", at)
            end = formatted.index(_CLOSE, line)
            role = formatted[at + len(_OPEN):line]
            yield json.loads(f'"{role}"') if "\\" in role else role, _plain(formatted[line + 1:end]), 0, 0
            at = end + len(_CLOSE)
        else:
            end = formatted.index(_END, at)
            yield ANSWERING, _plain(formatted[at:end]), at, end
            at = end + len(_END)


def render(role: str, text: str) -> str:
    """One turn such that parsing gives exactly this role and text."""
    escaped = _MARK.sub(r"\1\2\\", text)
    for heading, body in ((role, text), (role, escaped), (json.dumps(role)[1:-1], escaped)):
        turn = f"{body}{_END}" if role == ANSWERING else f"{_OPEN}{heading}\n{body}{_CLOSE}"
        try:
            if [found[:2] for found in parse(turn)] == [(role, text)]:
                return turn
        except ValueError:
            continue
    raise ValueError(f"a turn of {role!r} can't be rendered")


def rendered_turn(role: Column, text: Column) -> Column:
    """Turns as training text; a conversation is its turns one after another.
    A null role or text counts as empty."""

    @F.arrow_udf("string")
    def turn(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([render(r or "", t or "") for r, t in zip(roles.to_pylist(), texts.to_pylist())], pa.string())

    return turn(role, text)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``formatted`` for every row.  Rows stay apart,
    so that a conversation of any length fits into memory."""
    ship_package(turns.sparkSession)
    return turns.select("conv_id", "turn", rendered_turn(F.col("role"), F.col("text")).alias("formatted"))


_DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
            "formatted_chars bigint")


def read_back(formatted: DataFrame) -> DataFrame:
    """Parses formatted conversations and sums up what they hold: number of
    turns, a digest of all roles and texts (each followed by a line end),
    length and digest of the text under the loss mask, and the formatted
    length.  Turns come in ascending order (null first, ties by their text).
    Only running digests are kept, however long a conversation is."""
    ship_package(formatted.sparkSession)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in _DIGESTS.split(", ")]
        current, turns, loss, counts, done = None, None, None, [0, 0, 0], []

        def row() -> tuple:
            return current[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        def table() -> pa.RecordBatch:
            columns = list(zip(*done)) if done else [()] * len(names)
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for conv_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if current != (conv_id,):
                    if current:
                        done.append(row())
                    current, turns, loss, counts = (conv_id,), hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                counts[2] += len(text)
                for role, said, begin, end in parse(text):
                    counts[0] += 1
                    turns.update(f"{role}\n{said}\n".encode())
                    learned = _plain(text[begin:end])
                    counts[1] += len(learned)
                    loss.update(learned.encode())
            yield table()
            done = []
        if current:
            done.append(row())
            yield table()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted").mapInArrow(digests, _DIGESTS)
