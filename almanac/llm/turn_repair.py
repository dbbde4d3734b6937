"""Repair of damaged conversations with the fewest edits.

A repaired conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. Turns can be kept, deleted, given another role, or
inserted; each edit has a cost, blank and repeated turns must go. The cheapest edits
come from dynamic programming over the states of that pattern (Viterbi's algorithm),
backwards from the end; the edits are then read off forwards.

Turns are sorted over the tasks by conversation and place, so that a giant conversation
is cut into chunks, one for each task that it spans. Chunks work at the same time: each
starts from a speculative cost vector in place of the one that the next chunk will give.
A constant added to a vector changes no decision, and after a few turns vectors from
different starts mostly differ by a constant only (Maleki et al., "Parallelizing dynamic
programming through rank convergence", 2014). Chunks whose start was wrong by more than a
constant run again, until none is left. Only these vectors pass through the driver: at most
two for each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.llm.tasks import key_runs
from almanac.storage import materialize

# States: what the last turn was.
START, SYSTEM, USER, ASSISTANT = range(4)
# State after a kept turn, by the first letter of its role and the state before; -1 where it may not follow.
KEPT = {"s": (SYSTEM, -1, -1, -1), "u": (USER, USER, -1, USER), "a": (-1, -1, ASSISTANT, -1)}
OTHER = (-1, -1, -1, -1)
# State after an inserted turn or one with a new role, and that role.
PUT = (USER, USER, ASSISTANT, USER)
PUT_ROLE = ("user", "user", "assistant", "user")
LEGAL_PAIRS = {"su", "ua", "au"}
DELETE, INSERT, NEW_ROLE, LEFT_TRUNCATED = 4, 3, 3, 3

PIECE_CHARS = 1 << 22
TASK_CHARS = 1 << 26
WHITE = r" \t\n\u000B\f\r"

_COUNTS = ("blank", "duplicate", "truncated", "illegal", "cost")
_PIECE = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("piece", pa.int32()), *((c, pa.int64()) for c in _COUNTS),
    ("first_turn", pa.int64()), ("last_turn", pa.int64()), ("turns", pa.int64()), ("initials", pa.string()),
    ("audit", pa.string()), ("text", pa.string()), ("repaired_sha256", pa.string())])
_PIECE_SQL = ("conv_id long, part int, piece int, blank long, duplicate long, truncated long, illegal long, cost long, "
              "first_turn long, last_turn long, turns long, initials string, audit string, text string, "
              "repaired_sha256 string")
_RESULT = ["conv_id", "gaps", *_COUNTS, "audit", "repaired_sha256"]
_RESULT_SQL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
               "audit string, repaired_sha256 string")


def _with_inserts(costs) -> tuple:
    """Costs from each state if turns may be inserted first."""
    user, assistant = costs[USER], costs[ASSISTANT]
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


END = _with_inserts((0, inf, inf, 0))


@lru_cache(maxsize=65536)
def _costs(initial: str, truncated: bool, ahead: tuple) -> tuple:
    """Costs from each state before a turn to the end, given those after it."""
    extra = LEFT_TRUNCATED if truncated else 0
    costs = []
    for state, kept in enumerate(KEPT.get(initial, OTHER)):
        options = [DELETE + ahead[state], NEW_ROLE + extra + ahead[PUT[state]]]
        if kept >= 0:
            options.append(extra + ahead[kept])
        costs.append(min(options))
    return _with_inserts(costs)


def _relative(costs: tuple) -> tuple:
    """The vector less its smallest element: equal for vectors that differ by a constant."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=65536)
def _edits(initial: str, truncated: bool, ahead: tuple, state: int) -> tuple[str, int]:
    """Cheapest edits up to and including a turn, least in ASCII order, and the state after it."""
    extra = LEFT_TRUNCATED if truncated else 0
    costs, edits = _costs(initial, truncated, ahead), ""
    while True:
        if DELETE + ahead[state] == costs[state]:
            return edits + "D", state
        if INSERT + costs[PUT[state]] == costs[state]:
            edits, state = edits + "I", PUT[state]
            continue
        kept = KEPT.get(initial, OTHER)[state]
        if kept >= 0 and extra + ahead[kept] == costs[state]:
            return edits + "K", kept
        return edits + "R", PUT[state]


def _vectors_after(initials: list, faults: list, ahead: tuple) -> tuple[list[tuple], tuple]:
    """The relative cost vector after each turn, from the one after the last, and the one before all."""
    after = [ahead] * len(initials)
    for i in range(len(initials) - 1, -1, -1):
        after[i] = ahead
        if faults[i] not in ("blank", "duplicate"):  # these go in any case, which adds a constant
            ahead = _relative(_costs(initials[i], faults[i] == "truncated", ahead))
    return after, ahead


def _chunk_costs(ahead: dict[tuple[int, int], tuple]):
    """For each chunk in ahead: the vector before it, and the state after it for each state before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turns in key_runs(batches, "conv_id"):
            key = turns.column("part")[0].as_py(), turns.column("conv_id")[0].as_py()
            if key not in ahead:
                continue
            initials, faults = (turns.column(c).to_pylist() for c in ("initial", "fault"))
            after, before = _vectors_after(initials, faults, ahead[key])
            states = list(range(4))
            for initial, fault, vector in zip(initials, faults, after):
                if fault not in ("blank", "duplicate"):
                    states = [_edits(initial, fault == "truncated", vector, s)[1] for s in states]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[0]], pa.int32()), pa.array([key[1]]), pa.array([before], pa.list_(pa.int64())),
                 pa.array([states], pa.list_(pa.int64()))], ["part", "conv_id", "costs", "states"])
    return run


def settle_chunks(turns: DataFrame) -> tuple[dict, dict]:
    """For each chunk of a conversation in several tasks: the cost vector after it, the state before it."""
    edges = turns.groupBy("part").agg(F.min("conv_id"), F.max("conv_id")).orderBy("part").collect()
    chunks: dict[int, list[int]] = {}
    for part, *convs in edges:
        for conv in set(convs):
            chunks.setdefault(conv, []).append(part)
    chunks = {conv: parts for conv, parts in chunks.items() if len(parts) > 1}
    ahead = {(part, conv): END for conv, parts in chunks.items() for part in parts}
    found, open_chunks = {}, set(ahead)
    while open_chunks:
        of_open = turns.where(F.col("part").isin([part for part, _ in open_chunks])).select(
            "part", "conv_id", "initial", "fault")
        for row in of_open.mapInArrow(_chunk_costs({key: ahead[key] for key in open_chunks}),
                                      "part int, conv_id long, costs array<long>, states array<long>").collect():
            found[row.part, row.conv_id] = tuple(row.costs), row.states
        open_chunks = set()
        for conv, parts in chunks.items():
            for part, following in zip(parts, parts[1:]):
                costs = found[following, conv][0]
                if costs != ahead[part, conv]:
                    ahead[part, conv] = costs
                    open_chunks.add((part, conv))
    before = {}
    for conv, parts in chunks.items():
        state = START
        for part in parts:
            before[part, conv] = state
            state = found[part, conv][1][state]
    last = {(parts[-1], conv) for conv, parts in chunks.items()}
    return {key: (vector, key in last) for key, vector in ahead.items()}, before


def _repair_run(turns: pa.Table, ahead: tuple, state: int, is_last: bool, whole: bool) -> Iterator[dict]:
    """Faults, edits and repaired text of one conversation's turns within a task."""
    part, conv = turns.column("part")[0].as_py(), turns.column("conv_id")[0].as_py()
    initials, faults, copies, numbers, roles = (
        turns.column(c).to_pylist() for c in ("initial", "fault", "copies", "turn", "role"))
    texts = (text for chunk in turns.column("text").chunks for text in chunk)
    after, _ = _vectors_after(initials, faults, ahead)
    counts, audit, lines, size, piece = dict.fromkeys(_COUNTS, 0), [], [], 0, 0
    known = [n for n in numbers if n is not None]
    span = {"first_turn": min(known, default=None), "last_turn": max(known, default=None), "turns": len(set(known)),
            "initials": (initials[0] or " ") + (initials[-1] or " ")}
    empty = {"conv_id": conv, "part": part, "first_turn": None, "last_turn": None, "turns": 0, "initials": None}
    digest, begun = hashlib.sha256(), False

    def edit(edits: str, role: str, text, truncated: bool) -> None:
        nonlocal state, size
        for letter in edits:
            if letter == "D":
                counts["cost"] += DELETE
                continue
            line = f"{PUT_ROLE[state]}:"
            if letter == "K":
                line = f"{role}:"
                state = KEPT[role[0]][state]
            else:
                state = PUT[state]
                counts["cost"] += INSERT if letter == "I" else NEW_ROLE
            if letter != "I":
                line += text.as_py()
                counts["cost"] += LEFT_TRUNCATED * truncated
            lines.append(line)
            size += len(line)
        audit.append(edits)

    for i, text in enumerate(texts):
        fault, n = faults[i], copies[i]
        counts["illegal"] += (i > 0 and initials[i - 1] + initials[i] not in LEGAL_PAIRS) + n - 1
        if fault in ("blank", "duplicate"):
            counts[fault] += n
            edit("D" * n, roles[i], text, False)
        else:
            if fault:
                counts[fault] += 1
            counts["duplicate"] += n - 1
            edit(_edits(initials[i], fault == "truncated", after[i], state)[0], roles[i], text, fault == "truncated")
            edit("D" * (n - 1), roles[i], text, False)
        if size > PIECE_CHARS:
            if whole:
                digest.update(("\n" * begun + "\n".join(lines)).encode())
                begun = True
            else:
                yield empty | dict.fromkeys(_COUNTS, 0) | {
                    "piece": piece, "audit": "".join(audit), "text": "\n".join(lines)}
                piece, audit = piece + 1, []
            lines, size = [], 0
    if is_last:
        edit("I" * {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}[state], "", None, False)
    text = "\n".join(lines)
    if whole:
        digest.update(("\n" * (begun and bool(lines)) + text).encode())
    yield empty | counts | span | {"piece": piece, "audit": "".join(audit), "text": text if lines and not whole else None,
                                   "repaired_sha256": digest.hexdigest() if whole else None}


def _repair(ahead: dict, before: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for turns in key_runs(batches, "conv_id"):
            key = turns.column("part")[0].as_py(), turns.column("conv_id")[0].as_py()
            vector, is_last = ahead.get(key, (END, True))
            for row in _repair_run(turns, vector, before.get(key, START), is_last, key not in ahead):
                rows.append(row)
                if len(rows) >= 1000 or row["text"]:
                    yield pa.RecordBatch.from_pylist(rows, schema=_PIECE)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_PIECE)
    return run


def _gaps(first, last, turns: int) -> int:
    return 0 if first is None else last - first + 1 - turns


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its sorted pieces."""
    current = None

    def finish() -> pa.RecordBatch:
        values = [current, _gaps(first, last, turns), *counts.values(), "".join(audit), digest.hexdigest()]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], _RESULT)

    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if row["conv_id"] != current:
                if current is not None:
                    yield finish()
                current, counts, audit, digest = row["conv_id"], dict.fromkeys(_COUNTS, 0), [], hashlib.sha256()
                first = last = initial = None
                turns, begun = 0, False
            for name in _COUNTS:
                counts[name] += row[name]
            if row["initials"]:
                counts["illegal"] += initial is not None and initial + row["initials"][0] not in LEGAL_PAIRS
                initial = row["initials"][1]
            if row["first_turn"] is not None:
                turns += row["turns"] - (row["first_turn"] == last)
                first = row["first_turn"] if first is None else first
                last = row["last_turn"]
            audit.append(row["audit"])
            if row["text"] is not None:
                digest.update(("\n" * begun + row["text"]).encode())
                begun = True
    if current is not None:
        yield finish()


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns with their faults, sorted over all tasks by conversation and place.

    turns has conv_id, turn, role, text and copies. Turns without a number come first; turns
    with the same number are ordered by role and text. part numbers the task that holds a row.
    """
    turns = (turns.groupBy("conv_id", "turn", "role", "text").agg(F.sum("copies").alias("copies"))
             .withColumn("words", F.expr(f"trim(TRAILING '{WHITE}' FROM text)"))
             .withColumn("digest", F.unhex(F.sha2("text", 256)))
             .withColumn("place", F.coalesce("turn", F.lit(-2 ** 63))))
    turns = materialize(turns.select(
        "conv_id", "turn", "role", "text", "copies", "digest", "place", F.left("role", F.lit(1)).alias("initial"),
        F.when(F.col("words") == "", "blank").when(~F.right("words", F.lit(1)).isin(*".!?"), "truncated").alias("fault")))
    repeated = (turns.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("seen"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    marked = turns.join(repeated, ["conv_id", "role", "digest"], "left").withColumn(
        "fault", F.when((F.col("place") > F.col("seen")) & ~F.col("fault").eqNullSafe("blank"), "duplicate")
        .otherwise(F.col("fault")))
    chars = turns.agg(F.sum(F.length("text"))).first()[0] or 0
    order = ["conv_id", "place", "role", F.left("text", F.lit(64)), "digest"]
    tasks = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), chars // TASK_CHARS)
    return materialize(
        marked.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("part"), "conv_id", "turn", "role", "text", "copies", "initial", "fault"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and repaired text's SHA-256 of each conversation.

    gaps counts turn numbers that are missing between the smallest and the largest. Each turn
    counts for its first fault only: blank, duplicate (an earlier turn has its role and text),
    truncated (no end mark). illegal counts neighbouring turns whose roles may not follow each
    other. audit has a letter for each edit, in order: K keep, R new role, D delete, I insert;
    of equally cheap audits it is the first in ASCII order.
    """
    turns = sorted_turns(turns)
    ahead, before = settle_chunks(turns)
    pieces = materialize(turns.mapInArrow(_repair(ahead, before), _PIECE_SQL))
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("turns"), F.lit(0)).alias("gaps")
    whole = pieces.where("repaired_sha256 is not null").select(
        *[gaps if name == "gaps" else F.col(name) for name in _RESULT])
    cut = (pieces.where("repaired_sha256 is null").repartition("conv_id")
           .sortWithinPartitions("conv_id", "part", "piece").mapInArrow(_join_pieces, _RESULT_SQL))
    return whole.unionByName(cut)


def damaged_turns(conversations: DataFrame) -> DataFrame:
    """Turns with reproducible damage, by a checksum of conversation and turn number.

    A twentieth each is dropped, emptied, stripped of its end marks, repeated, or given to the
    user. Nulls count as one space.
    """
    def filled(name: str):
        return F.coalesce(F.col(name).cast("string"), F.lit(" "))
    damage = F.crc32(F.concat_ws(":", "conv_id", filled("turn"))) % 20
    return (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                 filled("role").alias("role"), filled("text").alias("text"), damage.alias("damage"))
            .where("damage <> 0")
            .select("conv_id", "turn", F.when(F.col("damage") == 4, "user").otherwise(F.col("role")).alias("role"),
                    F.when(F.col("damage") == 1, "").when(F.col("damage") == 2, F.translate("text", ".!?", ""))
                    .otherwise(F.col("text")).alias("text"),
                    F.when(F.col("damage") == 3, 2).otherwise(1).alias("copies")))


def repair_damage(conversations: DataFrame) -> DataFrame:
    """Damage conversations and repair them again; one row for every conv_id.

    Conversations that lose all turns have zeros, an empty audit and the hash of the empty text.
    Repeated rows are turns of their own, and null conv_ids are left out.
    """
    conversations = conversations.where("conv_id is not null")
    repaired = repair_conversations(damaged_turns(conversations))
    nothing = {name: 0 for name in ("gaps", *_COUNTS)} | {
        "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
            .join(repaired, "conv_id", "left").fillna(nothing).select(*_RESULT))


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored conversation, damaged and repaired."""
    return repair_damage(spark.read.parquet(f"{folder}/conversations.parquet"))
