"""Runs: stretches of words that keep repeating with a fixed period.

Words are appended piece by piece.  For every power of two L, each completed
aligned block of L words has a catcher, which compares the block with every
later block of L words that begins L to 2L - 1 words after it.  Each new word
completes one such later block for each L, so each word makes one comparison
at each level.  A match at distance q is the middle of a square (q words that
are followed by themselves); squares of one period that overlap merge into a
run.  A run of period q with at least 3q - 1 words contains an aligned block
that its catcher meets again, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words appended at once; a longer text is read in several pieces.
PIECE = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_OTHER_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def _prime_divisors(n: int) -> list[int]:
    found, p = [], 2
    while p * p <= n:
        if n % p == 0:
            found.append(p)
            while n % p == 0:
                n //= p
        p += 1
    return found + [n] * (n > 1)


class SquareCatcher:
    """Finds the runs of a sequence of word numbers that grows at its end.

    A run has at least ``min_length`` words and ``min_periods`` times its
    smallest period (3 or more, below which runs could pass the catchers).
    """

    def __init__(self, min_length: int = 6, min_periods: int = 4):
        if min_periods < 3:
            raise ValueError("min_periods must be at least 3")
        self.min_length, self.min_periods = min_length, min_periods
        self.words = np.empty(0, np.uint64)
        self.marks: list[np.ndarray] = []  # for each level, a hash of the block that begins at each word
        self.within = np.empty(0, np.int64)  # for each word, the end of a known run around it
        self.growing: set[tuple[int, int]] = set()  # (start, period) of squares that reach the last word
        self.found: set[tuple[int, int, int]] = set()

    def append(self, piece: np.ndarray) -> None:
        old = len(self.words)
        self.words = np.concatenate([self.words, piece.astype(np.uint64)])
        self.within = np.concatenate([self.within, np.zeros(len(piece), np.int64)])
        n = len(self.words)
        growing, self.growing = self.growing, set()
        for start, period in growing:
            differs = np.flatnonzero(self.words[old:] != self.words[old - period:n - period])
            self._merge(start, old + int(differs[0]) if len(differs) else n, period)
        level, size = 0, 1
        while self.min_periods * size <= n:
            self._catch(level, size)
            level, size = level + 1, 2 * size

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs so far, by start, then period."""
        ends = {(s, len(self.words), q) for s, q in self.growing if self._is_run(s, len(self.words), q)}
        return sorted((s, e - s, q) for s, e, q in self.found | ends)

    def _catch(self, level: int, size: int) -> None:
        """Compare the blocks of ``size`` words that the last piece completed with their catchers."""
        n = len(self.words)
        if level == len(self.marks):
            self.marks.append(np.empty(0, np.uint64))
        done, starts = len(self.marks[level]), n - size + 1
        if level == 0:
            new = (self.words[done:] + np.uint64(1)) * _ODD
            new ^= new >> np.uint64(29)
        else:
            halves = self.marks[level - 1]
            new = halves[done:starts] * _OTHER_ODD + halves[done + size // 2:starts + size // 2]
            new ^= new >> np.uint64(31)
        marks = self.marks[level] = np.concatenate([self.marks[level], new]) if done else new
        first = max(done, size)
        if first >= starts:
            return
        blocks = marks[(first // size - 1) * size:starts - size:size]
        caught = np.flatnonzero(marks[first:] == np.repeat(blocks, size)[first % size:][:starts - first]) + first
        if not len(caught):
            return
        block = (caught // size - 1) * size
        # Inside a run of a smaller period, longer matches only repeat that run.
        fresh = self.within[block] < caught + size
        block, periods = block[fresh], (caught - block)[fresh]
        for period in np.unique(periods).tolist():
            breaks = np.flatnonzero(self.words[:n - period] != self.words[period:])
            at = np.unique(np.searchsorted(breaks, block[periods == period]))
            begins = np.where(at > 0, breaks[at - 1] + 1 if len(breaks) else 0, 0)
            ends = np.append(breaks, n - period)[at] + period
            for start, end in zip(begins.tolist(), ends.tolist()):
                self._merge(start, end, period)

    def _merge(self, start: int, end: int, period: int) -> None:
        if end == len(self.words):
            self.growing.add((start, period))
        if self._is_run(start, end, period):
            self.within[start:end] = np.maximum(self.within[start:end], end)
            if end < len(self.words):
                self.found.add((start, end, period))

    def _is_run(self, start: int, end: int, period: int) -> bool:
        if end - start < max(self.min_length, self.min_periods * period):
            return False
        once = self.words[start:start + period]
        shifts = (period // p for p in _prime_divisors(period))
        return not any((once == self.words[start + s:start + s + period]).all() for s in shifts)


def word_runs(words: list[bytes], min_length: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``words``."""
    catcher, numbers = SquareCatcher(min_length, min_periods), {}
    for i in range(0, len(words), PIECE):
        catcher.append(np.array([numbers.setdefault(w, len(numbers)) for w in words[i:i + PIECE]], np.uint64))
    return catcher.runs()


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs`` (doc_id, text).

    ``runs`` lists (start, length, period) in words, by start, then period; a
    stretch is named by its smallest period and reaches as far as that period
    holds.  ``collapsed`` is the text with each run cut down to its first
    period, words joined by one space.  A null text counts as empty: no runs,
    collapsed to an empty text.  Repeated rows and null ids stay as they are,
    other columns are ignored, an empty table gives an empty result.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, left = [], []
            for text in batch.column(1).cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                runs = word_runs(words, min_length, min_periods)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                left.append(without_repeats(words, runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, run_type), pa.array(left, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {doc_id}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )


def run_summary(found: DataFrame) -> DataFrame:
    """One row of figures and checksums for each row of ``periodic_runs``.

    start, length and period describe the run with the most periods (ties:
    smallest start, then period) and are null where there is none.
    """
    # Lengths over periods compare exactly as cross products.
    more = "a.length * b.period > b.length * a.period"
    top = F.expr(
        "aggregate(runs, cast(null as struct<start:bigint,length:bigint,period:bigint>), "
        f"(b, a) -> if(b is null or {more}, a, b))"
    )
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
