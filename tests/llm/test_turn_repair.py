"""Conversation repair against a search over all edits, written without Spark."""

import hashlib
import random
import re
import zlib
from heapq import heappop, heappush

import pytest

from almanac.llm import turn_repair

PATTERN = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(rows):
    """Least (cost, audit, text) by a search in order of cost and audit; rows are (role, text, fault)."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, lines = heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        new = "a" if last == "u" else "u"
        name = {"a": "assistant", "u": "user"}[new]
        heappush(heap, (cost + 3, audit + "I", i, new, (*lines, f"{name}:")))
        if i < len(rows):
            role, text, fault = rows[i]
            heappush(heap, (cost + 4, audit + "D", i + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                heappush(heap, (cost + 3 + more, audit + "R", i + 1, new, (*lines, f"{name}:{text}")))
                if role[:1] and role[0] in PATTERN[last]:
                    heappush(heap, (cost + more, audit + "K", i + 1, role[0], (*lines, f"{role}:{text}")))


def _expected(rows):
    result = {}
    for conv in {r[0] for r in rows}:
        turns = []
        for _, turn, role, text in (r for r in rows if r[0] == conv):
            damage = zlib.crc32(f"{conv}:{' ' if turn is None else turn}".encode()) % 20
            role, text = " " if role is None else role, " " if text is None else text
            if damage:
                role = "user" if damage == 4 else role
                text = "" if damage == 1 else re.sub("[.!?]", "", text) if damage == 2 else text
                turns += [(turn, role, text)] * (1 + (damage == 3))
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        seen, judged = set(), []
        for _, role, text in turns:
            words = text.rstrip(" \t\n\v\f\r")
            fault = ("blank" if not words else "duplicate" if (role, text) in seen
                     else "" if words[-1] in ".!?" else "truncated")
            seen.add((role, text))
            judged.append((role, text, fault))
        cost, audit, repaired = _cheapest(judged)
        numbers = [t for t, _, _ in turns if t is not None]
        result[conv] = (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(f == name for _, _, f in judged) for name in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:])),
            cost, audit, hashlib.sha256(repaired.encode()).hexdigest())
    return result


def _made_up(seed):
    """Invented conversations: good ones, wrong orders, odd roles, nulls, repeated rows, and a long one."""
    rng = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 12) if conv else 150):
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.7 else rng.choice(
                ["system", "user", "assistant", "tool", None])
            text = rng.choice([f"Text {turn}.", "ok", "Yes!", "", None, " \t", f"cut {turn}", f"Well {turn}?  "])
            rows.append((conv, rng.choice([turn, turn, turn + 3, None]) if rng.random() < 0.2 else turn, role, text))
    return rows + [rows[3], rows[40], rows[40]]


@pytest.mark.parametrize("seed, tasks", [(1, 4), (2, 40)])
def test_repair_is_the_cheapest(spark, seed, tasks):
    rows = _made_up(seed)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        frame = spark.createDataFrame([(*r, "x", 5) for r in rows],
                                      "conv_id long, turn long, role string, text string, audit string, cost int")
        found = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_damage(frame).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == _expected(rows)


def test_long_texts_are_hashed_in_pieces(spark, monkeypatch):
    rows = [r for r in _made_up(7) if r[0] == 0]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turn_repair.sorted_turns(turn_repair.damaged_turns(frame)).orderBy("part").toArrow()
    monkeypatch.setattr(turn_repair, "PIECE_CHARS", 30)
    *_, last = turn_repair._repair_run(turns, turn_repair.END, turn_repair.START, True, True)
    assert last["repaired_sha256"] == _expected(rows)[0][-1]


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_damage(frame).count() == 0
