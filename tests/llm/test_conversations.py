"""Conversation repair against a search over all edits.

All turns here are made up for the tests.
"""
from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from deliverylens.llm import conversations as conv

SCHEMA = "conv_id long, turn long, role string, text string"


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def repair_by_search(rows):
    """(cost, audit, lines) over all edits, found by plain recursion on row and last role."""
    faults = faults_of(rows)

    @lru_cache(None)
    def rest(i, last, inserts):
        """Cheapest edits from row i on; last is the role initial before it, inserts how many came just before."""
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        follow = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}[follow]
        if inserts < 2:
            options.append(step(rest(i, follow, inserts + 1), 3, "I", (f"{name}:",)))
        if i < len(rows):
            _, role, text = rows[i]
            options.append(step(rest(i + 1, last, 0), 4, "D", ()))
            if faults[i] not in ("blank", "duplicate"):
                more = 3 * (faults[i] == "truncated")
                options.append(step(rest(i + 1, follow, 0), 3 + more, "R", (f"{name}:{text}",)))
                if role[:1] == follow or last == "" and role[:1] == "s":
                    options.append(step(rest(i + 1, role[:1], 0), more, "K", (f"{role}:{text}",)))
        return min((o for o in options if o), default=None)

    def step(after, cost, letter, lines):
        return after and (after[0] + cost, letter + after[1], lines + after[2])

    for i in range(len(rows), 0, -1):  # from the end, so that long conversations need no deep recursion
        for last in ("", "s", "u", "a"):
            rest(i, last, 0)
    return rest(0, "", 0)


def expected(rows):
    """Summary and checksum of one conversation given as (turn, role, text)."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, turns = faults_of(rows), {t for t, _, _ in rows if t is not None}
    cost, audit, lines = repair_by_search(rows)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def random_rows(rng, n):
    texts = ["Yes.", "No", " ", "", "Why?", "Go on!", "so\n", None, "Fine. "]
    roles = ["user", "assistant"] * 5 + ["system", "tool", None]
    return [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if rng.random() < .5 else f"Turn {rng.random()}.")
            for _ in range(n)]


def repaired(df):
    repair = conv.repair_conversations(df)
    digests = {r.conv_id: r.repaired_sha256 for r in conv.conversation_digests(repair.turns).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    return {r.conv_id: (*r[1:], digests.get(r.conv_id, nothing)) for r in repair.summary.collect()}


def as_table(spark, talks):
    return spark.createDataFrame([(k, *row) for k, rows in talks.items() for row in rows], SCHEMA)


def test_repairs_equal_the_search(spark):
    rng = random.Random(3)
    talks = {k: random_rows(rng, rng.randint(1, 9)) for k in range(400)}
    talks[None] = random_rows(rng, 5)
    got = repaired(as_table(spark, talks))
    assert got == {k: expected(rows) for k, rows in talks.items()}
    for summary in got.values():
        assert set(summary[6]) <= set("KRDI")


@pytest.mark.parametrize("block", [1, 3])
def test_stretches_join_to_the_same_repair(block, monkeypatch):
    monkeypatch.setattr(conv, "BLOCK", block)
    rng = random.Random(4)
    for _ in range(300):
        rows = [(i, r or " ", x or " ") for i, (_, r, x) in enumerate(random_rows(rng, rng.randint(1, 12)))]
        records, cut = [], rng.randint(0, len(rows))
        for start, stop in ((0, cut), (cut, len(rows))):
            if start < stop:
                part = conv._Stretch(1, start)
                for (turn, role, _), fault in list(zip(rows, faults_of(rows)))[start:stop]:
                    part.add(role[:1], fault, turn)
                records.append(part.record(whole=False))
        import pyarrow as pa
        chosen = list(conv._choose_ways([pa.RecordBatch.from_pylist(records)]))
        cost, audit, _ = repair_by_search(rows)
        assert (sum(c["cost"] for c in chosen), "".join(c["edits"] for c in chosen)) == (cost, audit)


def test_one_conversation_over_many_partitions(spark):
    rng = random.Random(6)
    talks = {7: [(i, *random_rows(rng, 1)[0][1:]) for i in range(700)], 8: random_rows(rng, 4), 6: [(3, "user", "Hm.")]}
    # Small advisory sizes keep the ordered rows in many partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repair = conv.repair_conversations(as_table(spark, talks).repartition(5))
        parts = repair.turns.where("conv_id = 7").select(F.shiftright("at", 33)).distinct().count()
        got = repaired(as_table(spark, talks))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert parts > 2
    assert got == {k: expected(rows) for k, rows in talks.items()}


def test_repaired_turns_are_in_legal_order(spark):
    rng = random.Random(8)
    turns = conv.repair_conversations(as_table(spark, {k: random_rows(rng, 6) for k in range(50)})).turns
    lines = {}
    for r in turns.orderBy("conv_id", "at", "nth").collect():
        lines.setdefault(r.conv_id, []).append(r.role[0])
    assert all(re.fullmatch("s?(ua)+", "".join(roles)) for roles in lines.values())


def test_repeats_extra_columns_and_empty_tables(spark):
    # One turn repeated very often: all but the first are deleted.
    rows = [(1, 0, "user", "Hello there.")] * 500 + [(1, 1, "assistant", "Hello to you.")]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"at": F.lit("x"), "edits": F.lit("y"), "part": F.lit(1)})
    got = repaired(df)[1]
    assert got[:6] == (0, 0, 499, 0, 499, 4 * 499) and got[6] == "K" + "D" * 499 + "K"
    empty = conv.repair_conversations(df.limit(0))
    assert empty.summary.collect() == [] and empty.turns.collect() == []
