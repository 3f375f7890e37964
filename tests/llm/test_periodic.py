"""Runs of repeating words against a brute-force search."""
from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from deliverylens.llm import periodic


def runs_by_brute_force(words, min_length=6, min_periods=4):
    """Every maximal stretch of each period, kept where no smaller period holds."""
    n, found = len(words), []
    for q in range(1, n // min_periods + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, q))
            if len(stretch) >= max(min_length, min_periods * q) and not smaller:
                found.append((start, end - start, q))
            start = end - q + 1
    return sorted(found)


def sample_texts():
    rng = random.Random(5)
    for n in (0, 1, 5, 6, 7, 30, 90, 200):
        for letters in ("a", "ab", "abc", "abcdefghij"):
            for _ in range(12):
                words = [rng.choice(letters) for _ in range(n)]
                for _ in range(rng.randint(0, 3)):  # plant stretches that repeat
                    at, q = rng.randint(0, n), rng.randint(1, 20)
                    stop = min(n, at + q * rng.randint(2, 7) + rng.randint(0, q))
                    for i in range(at + q, stop):
                        words[i] = words[i - q]
                yield words


def test_runs_equal_brute_force():
    for words in sample_texts():
        assert periodic.word_runs([w.encode() for w in words]) == runs_by_brute_force(words), words


@pytest.mark.parametrize("piece", [1, 3, 17])
def test_runs_do_not_depend_on_the_pieces(piece):
    for words in list(sample_texts())[::5]:
        catcher = periodic.SquareCatcher()
        numbers = np.array([ord(w) for w in words], np.uint64)
        for i in range(0, len(words), piece):
            catcher.append(numbers[i:i + piece])
            if i % 5 == 0:  # what is known so far is right at any time
                assert catcher.runs() == runs_by_brute_force(words[:i + piece])
        assert catcher.runs() == runs_by_brute_force(words)


def test_long_texts_are_read_in_pieces():
    n = 3 * periodic.PIECE
    assert periodic.word_runs([b"x"] * n) == [(0, n, 1)]
    words = [b"%d" % i for i in range(n)]
    words[1000:] = [words[1000 + i % 40_000] for i in range(n - 1000)]
    assert periodic.word_runs(words) == [(1000, n - 1000, 40_000)]


def test_rows_nulls_repeats_and_clashing_columns(spark):
    looped = "start " + "a b " * 3 + "a b\na  end"
    rows = [(1, looped, "x"), (1, looped, "x"), (2, None, "x"), (3, " \t", "x"), (None, "one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = periodic.periodic_runs(docs)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()), key=str)
    assert got == [(1, [(1, 9, 2)], "start a b end")] * 2 + [(2, [], ""), (3, [], ""), (None, [], "one two")]
    assert periodic.periodic_runs(docs.limit(0)).collect() == []

    row = periodic.run_summary(found).where("doc_id = 1").first()
    assert row[1:6] == (1, 1, 9, 2, 4500)
    assert row.runs_sha256 == hashlib.sha256(b"1,9,2\n").hexdigest()
    empty = periodic.run_summary(found).where("doc_id = 2").first()
    assert empty[1:6] == (0, None, None, None, None)
    assert empty.runs_sha256 == empty.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_summary_takes_the_run_with_most_periods(spark):
    text = "a b c " * 5 + "| " + "x y " * 6 + "| " + "u v " * 6
    row = periodic.run_summary(periodic.periodic_runs(spark.createDataFrame([(1, text)], "doc_id int, text string"))).first()
    assert (row.n_runs, row.start, row.length, row.period) == (3, 16, 12, 2)
