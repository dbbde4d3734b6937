"""Chat formatting: conversations to training text with a loss flag per segment.

A declarative template gives each role its marks and says whether its text is
learned from. A finite-state machine over the roles checks the turn order. Marks
that occur inside a text are escaped with backslashes, so that the output can be
read back without loss.

All turns of a conversation go through one task in order, because each turn's
check and the digests depend on the turns before. They are streamed: memory does
not grow with a conversation's length.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Marks(NamedTuple):
    """Text before and after a turn, and whether the turn's own text counts for the loss."""

    before: str
    after: str
    loss: bool


TEMPLATE = {
    "system": Marks("<<SYS>>", "<</SYS>>", False),
    "user": Marks("[INST]", "[/INST]", False),
    "assistant": Marks("<s>", "</s>", True),
}
# A turn of any other role states the role itself: <role>name</role>text</turn>
OTHER_ROLE, ROLE_END, TURN_END = "<role>", "</role>", "</turn>"

# Allowed roles after each state; a state is the role of the turn before.
TURN_ORDER = {
    "start": {"system", "user"},
    "system": {"user"},
    "user": {"assistant"},
    "assistant": {"user"},
}

_MARKS = sorted({m for marks in TEMPLATE.values() for m in marks[:2]} | {OTHER_ROLE, ROLE_END, TURN_END})
_ANY = "|".join(map(re.escape, _MARKS))
_TO_ESCAPE = re.compile(rf"(?<!\\)(\\*)({_ANY}|\Z)")
_ESCAPED = re.compile(rf"(?<!\\)(\\+)({_ANY}|\Z)")
_REAL_MARK = re.compile(rf"(?<!\\)(?:\\\\)*({_ANY})")

SEGMENTS = ("conv_id long, turn long, valid boolean, segments array<struct<text: string, loss: boolean>>")
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, valid boolean")


def escape(text: str) -> str:
    """Put an odd number of backslashes before each mark in text, an even number at its end."""
    return _TO_ESCAPE.sub(lambda m: m[1] * 2 + ("\\" if m[2] else "") + m[2], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[1][:len(m[1]) // 2] + m[2], text)


def format_turn(role: str, text: str) -> list[dict]:
    """A turn's segments in order: its marks and its escaped text."""
    if role in TEMPLATE:
        marks = TEMPLATE[role]
    else:
        marks = Marks(f"{OTHER_ROLE}{escape(role)}{ROLE_END}", TURN_END, False)
    return [{"text": marks.before, "loss": False}, {"text": escape(text), "loss": marks.loss},
            {"text": marks.after, "loss": False}]


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    marks = list(_REAL_MARK.finditer(formatted))
    first, last = marks[0], marks[-1]
    if first[1] == OTHER_ROLE:
        return (unescape(formatted[first.end():marks[1].start(1)]),
                unescape(formatted[marks[1].end():last.start(1)]))
    role = next(r for r, m in TEMPLATE.items() if m.before == first[1])
    return role, unescape(formatted[first.end():last.start(1)])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state = None, "start"
    schema = pa.schema([
        ("conv_id", pa.int64()), ("turn", pa.int64()), ("valid", pa.bool_()),
        ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))])
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            rows = []
            for row in batch.slice(first, 256).to_pylist():
                if row["conv_id"] != current:
                    current, state = row["conv_id"], "start"
                role = row["role"] or ""
                valid = role in TURN_ORDER.get(state, ())
                state = role
                rows.append({"conv_id": current, "turn": row["turn"], "valid": valid,
                             "segments": format_turn(role, row["text"] or "")})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def format_turns(conversations: DataFrame) -> DataFrame:
    """One row per turn, in order within each partition, each conversation in one partition.

    valid is false where the role may not follow the turn before. Turns without a
    number come last, and equal numbers are ordered by role and text; repeated rows are turns
    of their own; a null role or text counts as empty. Other columns are dropped.
    """
    turns = conversations.selectExpr("cast(conv_id as long) conv_id", "cast(turn as long) turn",
                                     "role", "text")
    return (turns.repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
            .mapInArrow(_format, SEGMENTS))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in DIGESTS.split(", ")]
    current = None
    started = False

    def finish() -> pa.RecordBatch:
        values = [current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, valid]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

    for batch in batches:
        for row in batch.to_pylist():
            if not started or row["conv_id"] != current:
                if started:
                    yield finish()
                current, started = row["conv_id"], True
                turns, loss = hashlib.sha256(), hashlib.sha256()
                n_turns = loss_chars = chars = 0
                valid = True
            formatted = "".join(s["text"] for s in row["segments"])
            role, text = read_turn(formatted)
            learned = "".join(unescape(s["text"]) for s in row["segments"] if s["loss"])
            turns.update(f"{role}\n{text}\n".encode())
            loss.update(learned.encode())
            n_turns += 1
            loss_chars += len(learned)
            chars += len(formatted)
            valid = valid and row["valid"]
    if started:
        yield finish()


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read the result back, and sum each one up in a row.

    The hashes cover role and text of every turn, and all text under the loss flag.
    """
    return format_turns(conversations).mapInArrow(_digest, DIGESTS)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every stored conversation."""
    return conversation_digests(spark.read.parquet(f"{folder}/conversations.parquet"))
