"""Repair of chat conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user and
an assistant turn.  Each row can be kept, given another role or deleted, and
empty turns can be inserted, at a price for each edit.  The cheapest repair is
the lightest derivation of a goal item from weighted deductions: the item
(i, state) says that i rows are dealt with and in which state the turn order
is.  Items leave an agenda by (cost, edits so far).  Every deduction adds to
both, so an item is final when it first leaves, as in Dijkstra's algorithm.

Conversations of any length work.  Rows are put in order across partitions,
and each partition derives, for its stretch of a conversation, the lightest
way from each state to each other.  Only those few results meet to choose the
way through all stretches, and each partition then applies its share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deliverylens.llm.common import staged

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3  # prices; TRUNCATED is added to a cut-off turn that stays
_WHITE = " \t\n\x0b\x0c\r"

# States of the turn order, and where the next turn's role initial leads.
EMPTY, SYSTEM, USER, ASSISTANT, GOAL = range(5)
_NEXT = {
    EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER},
}
#: Inserts that complete a conversation which ends in a state.
_CLOSING = {EMPTY: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
_LEGAL_PAIRS = {"su", "ua", "au"}
_ROLES = {"u": "user", "a": "assistant"}

#: Rows of one agenda; longer stretches are joined from the results of such blocks.
BLOCK = 64
Ways = dict[tuple[int, int], tuple[int, str]]  # (state before, state after) -> (cost, edits)


@lru_cache(1 << 16)
def lightest(rows: str, start: int, to_goal: bool) -> dict[int, tuple[int, str]]:
    """(cost, edits) of the lightest way from ``start`` over ``rows`` to each state, or to the goal.

    ``rows`` has two characters a row: its role initial, and ``.`` if it is
    sound, ``t`` if it is cut off or ``x`` if it has to go.  Turns are only
    inserted before a row or at the very end, so equal edits have one form.
    """
    n, done, ways = len(rows) // 2, set(), {}
    agenda = [(0, "", 0, start)]
    while agenda:
        cost, edits, i, state = heappop(agenda)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == n:
            ways[state] = cost, edits
            if state == GOAL:
                return {GOAL: (cost, edits)}
            if to_goal:
                end = _CLOSING[state]
                heappush(agenda, (cost + INSERT * len(end), edits + end, n, GOAL))
            continue
        initial, fault = rows[2 * i:2 * i + 2]
        heappush(agenda, (cost + DELETE, edits + "D", i + 1, state))
        for role, then in _NEXT[state].items():
            if role != "s":
                heappush(agenda, (cost + INSERT, edits + "I", i, then))
            if fault != "x" and (role == initial or role != "s"):
                price = (KEEP if role == initial else REROLE) + TRUNCATED * (fault == "t")
                heappush(agenda, (cost + price, edits + ("K" if role == initial else "R"), i + 1, then))
    return ways


def _ways(rows: str) -> Ways:
    return {(a, b): way for a in _NEXT for b, way in lightest(rows, a, False).items()}


def _joined(first: Ways, second: Ways) -> Ways:
    """Lightest ways over two stretches in a row."""
    both: Ways = {}
    for (a, b), (cost, edits) in first.items():
        for (c, d), (more, then) in second.items():
            if b == c:
                both[a, d] = min(both.get((a, d), (float("inf"), "")), (cost + more, edits + then))
    return both


class _Stretch:
    """What one partition knows of the rows of one conversation, gathered row by row."""

    def __init__(self, conv_id, at: int):
        self.conv_id, self.at, self.rows = conv_id, at, []
        self.joined: list[tuple[int, Ways]] = []  # blocks joined in pairs, as the digits of a binary counter
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.first_role = self.last_role = None

    def add(self, initial: str, fault: str | None, turn) -> None:
        if fault:
            self.faults[fault] += 1
        if self.last_role is None:
            self.first_role = initial
        else:
            self.illegal += self.last_role + initial not in _LEGAL_PAIRS
        self.last_role = initial
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        self.rows.append((initial or " ") + {None: ".", "truncated": "t"}.get(fault, "x"))
        if len(self.rows) == BLOCK:
            self._close_block()

    def _close_block(self) -> None:
        size, ways, self.rows = 1, _ways("".join(self.rows)), []
        while self.joined and self.joined[-1][0] == size:
            size, ways = 2 * size, _joined(self.joined.pop()[1], ways)
        self.joined.append((size, ways))

    def record(self, whole: bool) -> dict:
        if whole and not self.joined:
            ways = {(EMPTY, GOAL): lightest("".join(self.rows), EMPTY, True)[GOAL]}
        else:
            ways = _ways("".join(self.rows))
            for _, before in reversed(self.joined):
                ways = _joined(before, ways)
        return self.faults | {
            "conv_id": self.conv_id, "at": self.at, "illegal": self.illegal, "turns": self.turns,
            "first_turn": self.first_turn, "last_turn": self.last_turn,
            "first_role": self.first_role, "last_role": self.last_role,
            "ways": [{"before": a, "after": b, "cost": c, "edits": e} for (a, b), (c, e) in ways.items()],
        }


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _in_batches(records: Iterator[dict], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held, weight = [], 0
    for record in records:
        held.append(record)
        weight += 1 + len(record.get("text") or "") // 1024
        if weight >= size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One record for each conversation that a partition's ordered rows touch."""
    part, stretch, before = None, None, False  # before: another conversation precedes in this partition
    for row in _rows_of(batches):
        if stretch is None or row["part"] != part or row["conv_id"] != stretch.conv_id:
            same_part = stretch is not None and row["part"] == part
            if stretch is not None:
                yield stretch.record(whole=before and same_part)
            part, stretch, before = row["part"], _Stretch(row["conv_id"], row["at"]), same_part
        stretch.add(row["initial"], row["fault"], row["turn"])
    if stretch is not None:
        yield stretch.record(whole=False)


def _choose_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """For each stretch the edits that make its whole conversation cheapest."""
    for _, group in groupby(_rows_of(batches), key=lambda r: r["conv_id"]):
        # best: for each state the cost, the edits of each stretch and the states between them
        best, stretches = {EMPTY: (0, (), (EMPTY,))}, []
        for stretch in group:
            reached: dict[int, tuple] = {}
            for way in stretch.pop("ways"):
                if way["before"] in best:
                    cost, edits, states = best[way["before"]]
                    found = cost + way["cost"], (*edits, way["edits"]), (*states, way["after"])
                    reached[way["after"]] = min(reached.get(way["after"], found), found)
            best = reached
            stretches.append(stretch)
        if GOAL not in best:
            best = {GOAL: min(
                (cost + INSERT * len(_CLOSING[state]), (*edits[:-1], edits[-1] + _CLOSING[state]), states)
                for state, (cost, edits, states) in best.items()
            )}
        total, edits, states = best[GOAL]
        last_turn = last_role = None
        for k, stretch in enumerate(stretches):
            if k:
                stretch["illegal"] += last_role + stretch["first_role"] not in _LEGAL_PAIRS
            stretch["turns"] -= last_turn is not None and stretch["first_turn"] == last_turn
            last_role = stretch["last_role"]
            last_turn = stretch["last_turn"] if stretch["last_turn"] is not None else last_turn
            yield stretch | {"edits": edits[k], "state": states[k], "cost": 0 if k else total}


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows of the repaired conversations; each stretch's edits come just before its rows."""
    edits, state, row, nth = iter(""), EMPTY, None, 0

    def turn(edit: str, role: str, text: str) -> dict:
        return {"conv_id": row["conv_id"], "at": row["at"], "nth": nth, "role": role, "text": text, "edit": edit}

    def inserted() -> Iterator[dict]:
        """Turns inserted up to the next edit of a row, which is returned."""
        nonlocal state, nth
        for edit in edits:
            if edit != "I":
                return edit
            role = next(r for r in _NEXT[state] if r != "s")
            state = _NEXT[state][role]
            yield turn("insert", _ROLES[role], "")
            nth += 1
        return None

    for following in _rows_of(batches):
        if following["edits"] is not None:
            if row is not None:
                nth += 1
                yield from inserted()
            edits, state, row = iter(following["edits"]), following["state"], None
            continue
        row, nth = following, 0
        edit = yield from inserted()
        if edit == "K":
            state = _NEXT[state][row["role"][:1]]
            yield turn("keep", row["role"], row["text"])
        elif edit == "R":
            role = next(r for r in _NEXT[state] if r != "s")
            state = _NEXT[state][role]
            yield turn("rerole", _ROLES[role], row["text"])
    if row is not None:
        nth += 1
        yield from inserted()


class Repair(NamedTuple):
    """``summary`` has one row for each conversation, ``turns`` the repaired conversations."""

    summary: DataFrame
    turns: DataFrame


def repair_conversations(conversations: DataFrame) -> Repair:
    """Find and repair the faults of ``conversations`` (conv_id, turn, role, text).

    Rows are taken by turn, null first, ties by role, then text.  A null role
    or text counts as one space.  The first of these faults counts: *blank*
    (white space only), *duplicate* (role and text occurred earlier in the
    conversation), *truncated* (does not end in ``.``, ``!`` or ``?``).

    ``summary``: conv_id; gaps (turn numbers missing between the smallest and
    the largest); blank, duplicate, truncated; illegal (neighbours whose role
    initials are not su, ua or au); cost; audit (the edits in order: Keep,
    Rerole, Delete, Insert; of equally cheap ones the first in the alphabet).
    ``turns``: conv_id, at, nth, role, text, edit; ordered by at, then nth.

    Repeated rows are duplicates; rows with a null conv_id form a conversation
    of their own; an empty role is no role; other columns are ignored; empty
    tables give empty results.
    """
    id_type = conversations.schema["conv_id"].dataType
    turn_type = conversations.schema["turn"].dataType.simpleString()
    known = conversations.select(
        "conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    )
    # Equal rows may lie on either side of a boundary, so no row needs a task of its own.
    keys = ["conv_id", "turn", "role", "text", F.monotonically_increasing_id()]
    ordered = staged(
        known.repartitionByRange(*keys).sortWithinPartitions(*keys[:4]).withColumn("at", F.monotonically_increasing_id()),
        "conversation-rows",
    ).withColumn("part", F.shiftright("at", 33))

    text = F.rtrim("text", F.lit(_WHITE))
    first = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    judged = ordered.select("conv_id", "turn", "part", "at", F.left("role", F.lit(1)).alias("initial"), text.alias("kept")).select(
        "conv_id", "turn", "part", "at", "initial",
        (F.col("kept") == "").alias("blank"), (~F.right("kept", F.lit(1)).isin(*".!?")).alias("truncated"),
    ).join(first, "at", "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("first").isNull(), "duplicate").when(F.col("truncated"), "truncated")

    conv_id = f"conv_id {id_type.simpleString()}"
    found = f"{conv_id}, at long, blank long, duplicate long, truncated long, illegal long, turns long, " \
        f"first_turn {turn_type}, last_turn {turn_type}, first_role string, last_role string"
    stretches = _mapped(
        judged.select("conv_id", "turn", "part", "at", "initial", fault.alias("fault")).repartition("part").sortWithinPartitions("at"),
        _stretches, f"{found}, ways array<struct<before:int,after:int,cost:bigint,edits:string>>",
    )
    chosen = staged(
        _mapped(stretches.repartition("conv_id").sortWithinPartitions("conv_id", "at"), _choose_ways, f"{found}, edits string, state int, cost long"),
        "conversation-edits",
    )
    span = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns")
    summary = chosen.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "edits"))), lambda x: x["edits"]), "").alias("audit"),
    )

    plans = chosen.select("conv_id", "at", F.shiftright("at", 33).alias("part"), "edits", "state")
    both = ordered.select("conv_id", "at", "part", "role", "text").unionByName(plans, allowMissingColumns=True)
    turns = _mapped(
        both.repartition("part").sortWithinPartitions("at", F.col("edits").isNull()),
        _apply, f"{conv_id}, at long, nth int, role string, text string, edit string",
    )
    return Repair(summary, turns)


def _mapped(df: DataFrame, step, schema: str) -> DataFrame:
    """``df`` through a generator of records, batch by batch."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(lambda batches: _in_batches(step(batches), arrow), schema)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): checksum of each conversation's lines ``role:text``.

    The lines pass through the checksum in order and are never gathered.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in groupby(_rows_of(batches), key=lambda r: r["conv_id"]):
            checksum = hashlib.sha256()
            for i, row in enumerate(rows):
                checksum.update(f"{chr(10) * (i > 0)}{row['role']}:{row['text']}".encode())
            yield {"conv_id": conv_id, "repaired_sha256": checksum.hexdigest()}

    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return _mapped(
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth"), digest, f"conv_id {conv_id}, repaired_sha256 string"
    )
