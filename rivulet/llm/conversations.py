"""Repair of conversation structure: the cheapest edits that give a well-formed exchange.

A well-formed conversation is empty or an optional system message followed by
user and assistant messages in turn, an assistant's last.  Each message can be
kept, given another role or deleted, and empty messages can be inserted; the
edits of least total cost are found by iterative-deepening A*: a depth-first
search that takes edits in the order of their letters, under a bound on the
cost that rises until a path ends well.  What a failed state would have needed
is written to a table, which cuts later visits short.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What each edit costs; a message cut off in mid-sentence costs more unless it is deleted.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5

# What a conversation can look like so far: nothing yet, or the last message's role.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_WHOLE = (NOTHING, ASSISTANT)
_AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
_NEXT = [USER, USER, ASSISTANT, USER]  # the user's or assistant's message that fits next
_NAMES = {USER: "user", ASSISTANT: "assistant"}

FINE, WORTHLESS, TRUNCATED = range(3)
_INITIALS = "sua"
STRETCH = 16  # messages between the places up to which conversations are solved, from the end
SHORT = 64    # conversations up to this length are often alike, so their edits are remembered

_SPACE = " \t\n\x0b\x0c\r"


def _edits(initial: str, fault: int, state: int) -> list[tuple[str, int, int, int]]:
    """``letter, cost, messages used, state after`` of the edits at a message, by letter."""
    found = [("D", DELETE, 1, state), ("I", INSERT, 0, _NEXT[state])]
    if fault != WORTHLESS:
        more = CUT_OFF if fault == TRUNCATED else 0
        if state in _AFTER.get(initial, {}):
            found.append(("K", KEEP + more, 1, _AFTER[initial][state]))
        found.append(("R", REROLE + more, 1, _NEXT[state]))
    return found


# Edits by message code (three for each initial, one for each fault) and state; the last code is the end.
_MOVES = [[_edits(initial, fault, state) for state in range(4)] for initial in (*_INITIALS, "") for fault in range(3)]
_END = len(_MOVES)
_MOVES.append([[("I", INSERT, 0, _NEXT[state])] for state in range(4)])


def _deepen(codes: bytes, need: list[int], at: int, state: int, goal: int) -> str:
    """Letters of the first path from ``at`` to ``goal`` within the least bound that has one.

    ``need`` holds for each message and state what is still to pay at least.
    It is exact at ``goal`` and rises wherever the search fails.
    """
    end = len(codes) - 1
    while True:
        left = need[4 * at + state]
        # Message, state, what may be spent, next edit to try, least that an untaken edit needs, cost and letter of the last.
        path = [[at, state, left, 0, 1 << 60, 0, ""]]
        while path:
            frame = path[-1]
            i, q, left, tried, least, cost, _ = frame
            if i == goal and (i < end or q in _WHOLE):
                return "".join(f[6] for f in path)
            moves = _MOVES[codes[i]][q]
            while tried < len(moves):
                letter, price, used, after = moves[tried]
                wants = price + need[4 * (i + used) + after]
                tried += 1
                if wants <= left:
                    frame[3], frame[4] = tried, least
                    path.append([i + used, after, left - price, 0, 1 << 60, price, letter])
                    break
                least = min(least, wants)
            else:
                need[4 * i + q] = max(need[4 * i + q], least)
                path.pop()
                if path:
                    path[-1][4] = min(path[-1][4], cost + need[4 * i + q])


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; among equals the letters that sort first.

    Long conversations are first solved from the end, a stretch at a time, so
    that the work grows with their length and not with its square.
    """
    n = len(codes)
    codes += bytes([_END])
    need = [0] * (4 * n) + [0, 2 * INSERT, INSERT, 0]
    goal = n
    for at in range((n - 1) // STRETCH * STRETCH, -1, -STRETCH):
        # What is known at the goal holds before it, too; and a faulty message costs two at least, deleted or not.
        least = min(need[4 * goal:4 * goal + 4])
        for i in range(goal - 1, at - 1, -1):
            least += DELETE if codes[i] % 3 != FINE else 0
            need[4 * i:4 * i + 4] = [least] * 4
        if at:
            for state in range(4):
                _deepen(codes, need, at, state, goal)
            goal = at
    letters = _deepen(codes, need, 0, NOTHING, n)
    return need[0], letters


_common = lru_cache(1 << 16)(cheapest_edits)


def _repair(messages: list[tuple[int | None, str, str]]) -> dict:
    """The report on one conversation, whose messages ``turn, role, text`` stand in order."""
    seen, codes, faults = set(), bytearray(), [0, 0, 0]
    for _, role, text in messages:
        content = text.strip(_SPACE)
        fault = 0 if not content else 1 if (role, text) in seen else 2 if content[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
        codes.append(3 * (_INITIALS.find(role[0]) if role[:1] and role[0] in _INITIALS else 3)
                     + (FINE if fault is None else TRUNCATED if fault == 2 else WORTHLESS))
    cost, audit = (_common if len(codes) <= SHORT else cheapest_edits)(bytes(codes))
    repaired, state, rest = [], NOTHING, iter(messages)
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        state = _AFTER[role[0]][state] if letter == "K" else _NEXT[state]
        repaired.append({"role": role if letter == "K" else _NAMES[state], "text": text})
    turns = {turn for turn, _, _ in messages if turn is not None}
    initials = [role[:1] for _, role, _ in messages]
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            "blank": faults[0], "duplicate": faults[1], "truncated": faults[2],
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": repaired}


def repair(messages: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the repaired messages.

    Messages are taken by turn, null turns first, equal turns by role and text.
    The first fault of each counts: ``blank`` (no text but white space),
    ``duplicate`` (role and text stood before) or ``truncated`` (the last
    character ends no sentence).  ``gaps`` counts turns missing between the first
    and the last, ``illegal`` neighbours whose roles may not follow each other.

    ``audit`` has a letter for each edit in order, K(eep), R(erole), D(elete) or
    I(nsert); blank and duplicate messages are always deleted.  ``cost`` is their
    price, and ``repaired`` lists ``role`` and ``text`` of what results.  Null
    roles and texts are read as one space.  Rows without a conversation id form
    one conversation.  Rows reach their task sorted, and a task holds the messages of
    one conversation at a time.
    """
    kind = messages.schema[conv_id].dataType.simpleString()
    rows = messages.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, schema = [], None

        def rows_of() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = schema or pa.schema([
                    ("conv_id", batch.schema.field("conv_id").type),
                    *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string()),
                    ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for one, group in groupby(rows_of(), itemgetter(0)):
            held.append({"conv_id": one, **_repair([row[1:] for row in group])})
            if len(held) == 1000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
                .mapInArrow(reports, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                     "cost long, audit string, repaired array<struct<role: string, text: string>>"))
